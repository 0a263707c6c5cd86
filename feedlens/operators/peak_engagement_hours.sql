-- Hours whose mean engagement exceeds 1.2 times the plain mean of hourly means.
WITH posts AS (
    SELECT CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END AS event_time, CAST(likes AS BIGINT) + comments + shares + saves AS total FROM social_posts
),
hourly AS (
    SELECT CAST(hour(event_time) AS INTEGER) AS hour, avg(total) AS mean, count(total)::BIGINT AS count,
           stddev_samp(total) AS std
    FROM posts WHERE event_time IS NOT NULL GROUP BY 1
)
SELECT * FROM hourly
WHERE mean IS NOT NULL AND mean > 1.2 * (SELECT avg(mean) FROM hourly WHERE mean IS NOT NULL)
