-- Posts whose total engagement is strictly above the interpolated 95th percentile.
WITH posts AS (SELECT post_id, CAST(likes AS BIGINT) + comments + shares + saves AS total FROM social_posts),
t AS (SELECT quantile_cont(total, 0.95) AS threshold FROM posts)
SELECT post_id, total AS total_engagement, CAST(threshold AS DOUBLE) AS threshold
FROM posts, t WHERE total > threshold
