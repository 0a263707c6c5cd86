-- Each post with the latest follower count read at or before it, and its engagement per follower.
WITH posts AS (
    SELECT row_number() OVER () AS rid, post_id, user_id, CAST(likes AS BIGINT) + comments + shares + saves AS total,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END AS at
    FROM social_posts
),
readings AS (
    SELECT user_id, snapshot_id, followers, timezone('UTC', observed_at) AS at
    FROM follower_counts
    WHERE followers IS NOT NULL
),
latest AS (
    SELECT rid, arg_max(followers, (r.at, r.snapshot_id)) AS followers
    FROM posts p JOIN readings r ON p.user_id = r.user_id AND r.at <= p.at
    GROUP BY rid
)
SELECT post_id, followers, total AS total_engagement,
       CASE WHEN followers IS NOT NULL THEN total / greatest(followers, 1) END AS audience_engagement_rate
FROM posts LEFT JOIN latest USING (rid)
