-- Earliest and latest parsable event time and the number of rows.
SELECT min(event_time) AS start, max(event_time) AS "end", count(*)::BIGINT AS total_posts
FROM (SELECT CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END AS event_time FROM social_posts)
