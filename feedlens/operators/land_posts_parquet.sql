-- The landed table read back: every post with the date of its event time.
SELECT *, CAST(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END AS DATE) AS event_date FROM social_posts
