-- The hour with the highest mean engagement, earliest on ties.
WITH posts AS (
    SELECT CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END AS event_time, CAST(likes AS BIGINT) + comments + shares + saves AS total FROM social_posts
)
SELECT CAST(hour(event_time) AS INTEGER) AS hour, avg(total) AS mean
FROM posts WHERE event_time IS NOT NULL GROUP BY 1
HAVING avg(total) IS NOT NULL
ORDER BY mean DESC, hour
LIMIT 1
