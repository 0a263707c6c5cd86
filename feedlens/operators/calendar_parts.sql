-- Event hour and the three weekday codings.
WITH t AS (SELECT post_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END AS e FROM social_posts)
SELECT post_id, CAST(hour(e) AS INTEGER) AS hour_of_day, CAST(dayofweek(e) + 1 AS INTEGER) AS day_sun1,
       CAST(isodow(e) - 1 AS INTEGER) AS day_mon0, CAST(isodow(e) AS INTEGER) AS day_mon1
FROM t
