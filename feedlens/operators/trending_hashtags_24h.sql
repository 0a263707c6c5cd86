-- Top 20 tags of the last 24 hours of data by frequency per hour times ln(mean engagement + 1).
WITH posts AS (
    SELECT row_number() OVER () AS rid, hashtags,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END AS event_time,
           CAST(likes AS BIGINT) + comments + shares + saves AS total
    FROM social_posts
),
win AS (
    SELECT * FROM posts
    WHERE event_time >= (SELECT max(event_time) FROM posts) - INTERVAL 24 HOUR
),
span AS (
    SELECT (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 3600000000.0 AS hours FROM win
),
occ AS (SELECT rid, total, unnest(hashtags) AS tag FROM win),
per_post AS (
    SELECT tag, rid, any_value(total) AS total, count(*) AS n FROM occ WHERE tag IS NOT NULL GROUP BY tag, rid
),
agg AS (
    SELECT tag, sum(n)::BIGINT AS count, count(*)::BIGINT AS posts, avg(total) AS avg_engagement
    FROM per_post GROUP BY tag HAVING sum(n) >= 5
),
scored AS (
    SELECT tag AS hashtag, count, posts, avg_engagement,
           count / greatest((SELECT hours FROM span), 1.0) AS frequency_per_hour
    FROM agg
)
SELECT CAST(row_number() OVER (ORDER BY trend_score DESC NULLS LAST, hashtag) AS INTEGER) AS rank,
       hashtag, count, posts, avg_engagement, frequency_per_hour, trend_score
FROM (SELECT *, frequency_per_hour * ln(avg_engagement + 1) AS trend_score FROM scored)
ORDER BY rank
LIMIT 20
