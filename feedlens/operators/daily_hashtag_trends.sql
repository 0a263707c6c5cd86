-- Per event date: top 20 tags by the trend score over that day's rows.
WITH posts AS (
    SELECT row_number() OVER () AS rid, hashtags, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END AS event_time,
           CAST(likes AS BIGINT) + comments + shares + saves AS total
    FROM social_posts
),
days AS (SELECT *, CAST(event_time AS DATE) AS day FROM posts WHERE event_time IS NOT NULL),
spans AS (
    SELECT day, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 3600000000.0 AS hours FROM days GROUP BY day
),
per_post AS (
    SELECT day, tag, rid, any_value(total) AS total, count(*) AS n
    FROM (SELECT day, rid, total, unnest(hashtags) AS tag FROM days)
    WHERE tag IS NOT NULL GROUP BY day, tag, rid
),
agg AS (
    SELECT day, tag, sum(n)::BIGINT AS count, count(*)::BIGINT AS posts, avg(total) AS avg_engagement
    FROM per_post GROUP BY day, tag HAVING sum(n) >= 5
),
scored AS (
    SELECT a.day, a.tag AS hashtag, count, posts, avg_engagement,
           count / greatest(s.hours, 1.0) AS frequency_per_hour,
           count / greatest(s.hours, 1.0) * ln(avg_engagement + 1) AS trend_score
    FROM agg a JOIN spans s USING (day)
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY trend_score DESC NULLS LAST, hashtag) AS INTEGER) AS rank
    FROM scored
)
SELECT day, rank, hashtag, count, posts, avg_engagement, frequency_per_hour, trend_score FROM ranked WHERE rank <= 20
