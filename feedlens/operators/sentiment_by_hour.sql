-- Rows per event hour and exact label, with the label's share of the hour.
WITH rows AS (
    SELECT CAST(hour(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END) AS INTEGER) AS hour, sentiment_hint AS label FROM social_posts
),
c AS (SELECT hour, label, count(*)::BIGINT AS count FROM rows WHERE hour IS NOT NULL AND label IS NOT NULL GROUP BY 1, 2)
SELECT hour, label, count, count / sum(count) OVER (PARTITION BY hour) AS share FROM c
