-- Up to five tags each post lacks that most often go with those it has; the most used ones without tags.
WITH posts AS (SELECT row_number() OVER () AS rid, post_id, hashtags FROM social_posts),
tags AS (
    SELECT DISTINCT rid, tag FROM (SELECT rid, unnest(hashtags) AS tag FROM posts) WHERE tag IS NOT NULL
),
used AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
pairs AS (
    SELECT a.tag AS tag, b.tag AS other, count(*) AS n
    FROM tags a JOIN tags b ON a.rid = b.rid AND a.tag <> b.tag
    GROUP BY a.tag, b.tag
    HAVING count(*) >= 5
),
candidates AS (
    SELECT t.rid, p.other AS tag, max(p.n / u.n) AS score
    FROM tags t JOIN pairs p ON t.tag = p.tag JOIN used u ON u.tag = t.tag
    WHERE NOT EXISTS (SELECT 1 FROM tags o WHERE o.rid = t.rid AND o.tag = p.other)
    GROUP BY t.rid, p.other
    UNION ALL
    SELECT p.rid, u.tag, u.n
    FROM posts p, used u
    WHERE u.n >= 5 AND NOT EXISTS (SELECT 1 FROM tags o WHERE o.rid = p.rid)
),
best AS (
    SELECT rid, tag, row_number() OVER (PARTITION BY rid ORDER BY score DESC, tag) AS place FROM candidates
),
suggested AS (SELECT rid, list(tag ORDER BY place) AS suggestions FROM best WHERE place <= 5 GROUP BY rid)
SELECT post_id, coalesce(suggestions, CAST([] AS VARCHAR[])) AS suggestions
FROM posts LEFT JOIN suggested USING (rid)
