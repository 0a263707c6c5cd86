-- Per account: rows, distinct posts, engagement, distinct tags, active period and handles.
WITH posts AS (
    SELECT user_id, post_id, username, hashtags, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END AS event_time,
           CAST(likes AS BIGINT) + comments + shares + saves AS total
    FROM social_posts WHERE user_id IS NOT NULL
),
tags AS (
    SELECT user_id, count(DISTINCT tag)::BIGINT AS distinct_hashtags
    FROM (SELECT user_id, unnest(hashtags) AS tag FROM posts) WHERE tag IS NOT NULL GROUP BY user_id
),
handles AS (
    SELECT user_id, list_sort(list(DISTINCT username)) AS handles
    FROM posts WHERE username IS NOT NULL GROUP BY user_id
)
SELECT p.user_id, count(*)::BIGINT AS rows, count(DISTINCT post_id)::BIGINT AS distinct_posts,
       coalesce(sum(total), 0)::BIGINT AS total_engagement, avg(total) AS avg_engagement,
       coalesce(any_value(t.distinct_hashtags), 0)::BIGINT AS distinct_hashtags,
       min(event_time) AS first_event, max(event_time) AS last_event,
       coalesce(any_value(h.handles), []::VARCHAR[]) AS handles
FROM posts p LEFT JOIN tags t USING (user_id) LEFT JOIN handles h USING (user_id)
GROUP BY p.user_id
