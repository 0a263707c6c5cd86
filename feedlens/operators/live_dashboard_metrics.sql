-- The dashboard row: posts, mean filled engagement, label counts, top caption tags, posts per minute.
WITH tags AS (
    SELECT unnest(list_filter(regexp_split_to_array(coalesce(content, ''), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: starts_with(t, '#'))) AS hashtag
    FROM social_posts
),
top AS (
    SELECT hashtag, count(*)::BIGINT AS count FROM tags GROUP BY hashtag ORDER BY count DESC, hashtag LIMIT 10
),
agg AS (
    SELECT count(*)::BIGINT AS total_posts,
           avg(CAST(coalesce(likes, 0) AS BIGINT) + coalesce(comments, 0) + coalesce(shares, 0) + coalesce(saves, 0)) AS mean,
           count(*) FILTER (WHERE sentiment_hint = 'positive')::BIGINT AS positive,
           count(*) FILTER (WHERE sentiment_hint = 'negative')::BIGINT AS negative,
           count(*) FILTER (WHERE sentiment_hint = 'neutral')::BIGINT AS neutral,
           (epoch_us(max(processed_timestamp)) - epoch_us(min(processed_timestamp))) / 60000000.0 AS minutes
    FROM social_posts
)
SELECT total_posts, round_even(coalesce(mean, 0.0), 1) AS avg_engagement, positive, negative, neutral,
       coalesce((SELECT list({'hashtag': hashtag, 'count': count} ORDER BY count DESC, hashtag) FROM top), []) AS top_hashtags,
       round_even(total_posts / greatest(coalesce(minutes, 0.0), 1.0), 1) AS processing_rate
FROM agg
