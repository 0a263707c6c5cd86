-- Per tag and event hour: occurrences, posts, mean engagement and share of the hour's posts.
WITH posts AS (
    SELECT row_number() OVER () AS rid, hashtags, CAST(hour(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END) AS INTEGER) AS hour,
           CAST(likes AS BIGINT) + comments + shares + saves AS total
    FROM social_posts
),
hours AS (SELECT hour, count(*) AS hour_rows FROM posts WHERE hour IS NOT NULL GROUP BY hour),
per_post AS (
    SELECT hour, tag, rid, any_value(total) AS total, count(*) AS n
    FROM (SELECT hour, rid, total, unnest(hashtags) AS tag FROM posts WHERE hour IS NOT NULL)
    WHERE tag IS NOT NULL GROUP BY hour, tag, rid
)
SELECT tag AS hashtag, p.hour, sum(n)::BIGINT AS count, count(*)::BIGINT AS posts, avg(total) AS avg_engagement,
       count(*) / any_value(h.hour_rows) AS share
FROM per_post p JOIN hours h USING (hour)
GROUP BY tag, p.hour
