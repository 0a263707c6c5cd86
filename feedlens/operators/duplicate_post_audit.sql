-- Post ids landed more than once, with distinct versions, landing span and likes spread.
WITH versions AS (
    SELECT post_id, count(*) AS n FROM (SELECT DISTINCT * FROM social_posts) GROUP BY post_id
)
SELECT p.post_id, count(*)::BIGINT AS rows, any_value(v.n)::BIGINT AS versions,
       min(processed_timestamp) AS first_processed, max(processed_timestamp) AS last_processed,
       CAST(max(likes) - min(likes) AS INTEGER) AS likes_gain
FROM social_posts p JOIN versions v USING (post_id)
GROUP BY p.post_id
HAVING count(*) >= 2
