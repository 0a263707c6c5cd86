-- Per event date: rows, late and early landings, and mean and greatest lag in seconds.
WITH rows AS (
    SELECT CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END AS event_time, timezone('UTC', processed_timestamp) AS landed FROM social_posts
),
lags AS (
    SELECT CAST(event_time AS DATE) AS event_date, (epoch_us(landed) - epoch_us(event_time)) / 1000000.0 AS lag FROM rows
)
SELECT event_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE lag > 3600)::BIGINT AS late_rows,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS early_rows,
       avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM lags GROUP BY event_date
