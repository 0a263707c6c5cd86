-- Age at landing in hours (whole seconds each side) and engagement per hour of age.
WITH a AS (
    SELECT post_id, CAST(likes AS BIGINT) + comments + shares + saves AS total,
           (CAST(floor(epoch_us(timezone('UTC', processed_timestamp)) / 1000000) AS BIGINT)
            - CAST(floor(epoch_us(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END) / 1000000) AS BIGINT)) / 3600.0 AS hours
    FROM social_posts
)
SELECT post_id, hours AS hours_since_post,
       total / CASE WHEN hours IS NULL OR hours < 1 THEN 1.0 ELSE hours END AS engagement_velocity
FROM a
