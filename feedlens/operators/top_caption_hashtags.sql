-- The ten most frequent hashtag tokens written in captions, ties by tag.
WITH tags AS (
    SELECT unnest(list_filter(regexp_split_to_array(coalesce(content, ''), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: starts_with(t, '#'))) AS hashtag
    FROM social_posts
),
c AS (SELECT hashtag, count(*)::BIGINT AS count FROM tags GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY count DESC, hashtag) AS INTEGER) AS rank, hashtag, count
FROM c ORDER BY count DESC, hashtag LIMIT 10
