-- Occurrences of each exact tag string, kept when mentioned at least 5 times.
SELECT tag AS hashtag, count(*)::BIGINT AS count
FROM (SELECT unnest(hashtags) AS tag FROM social_posts)
WHERE tag IS NOT NULL
GROUP BY tag
HAVING count(*) >= 5
