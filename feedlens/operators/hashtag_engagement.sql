-- Per exact tag: rows holding it and their mean engagement.
WITH posts AS (
    SELECT row_number() OVER () AS rid, hashtags, CAST(likes AS BIGINT) + comments + shares + saves AS total
    FROM social_posts
),
per_post AS (
    SELECT tag, rid, any_value(total) AS total
    FROM (SELECT rid, total, unnest(hashtags) AS tag FROM posts)
    WHERE tag IS NOT NULL
    GROUP BY tag, rid
)
SELECT tag AS hashtag, count(*)::BIGINT AS posts, avg(total) AS avg_engagement FROM per_post GROUP BY tag
