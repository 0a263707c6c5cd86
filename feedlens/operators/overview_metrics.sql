-- Row count, mean filled engagement and posts per minute of landing time, half-even rounding.
WITH agg AS (
    SELECT count(*)::BIGINT AS total_posts,
           avg(CAST(coalesce(likes, 0) AS BIGINT) + coalesce(comments, 0) + coalesce(shares, 0) + coalesce(saves, 0)) AS mean,
           (epoch_us(max(processed_timestamp)) - epoch_us(min(processed_timestamp))) / 60000000.0 AS minutes
    FROM social_posts
)
SELECT total_posts, round_even(coalesce(mean, 0.0), 1) AS avg_engagement,
       round_even(total_posts / greatest(coalesce(minutes, 0.0), 1.0), 1) AS processing_rate
FROM agg
