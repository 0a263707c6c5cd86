-- Tag and mention counts, joined tag text and the eight tracked-tag flags.
SELECT post_id,
       CAST(coalesce(len(hashtags), 0) AS INTEGER) AS hashtag_count,
       CAST(coalesce(len(mentions), 0) AS INTEGER) AS mention_count,
       coalesce(list_aggregate(hashtags, 'string_agg', ' '), '') AS hashtag_text,
       CASE WHEN list_contains(hashtags, '#love') THEN 1 ELSE 0 END AS has_love,
       CASE WHEN list_contains(hashtags, '#instagood') THEN 1 ELSE 0 END AS has_instagood,
       CASE WHEN list_contains(hashtags, '#photooftheday') THEN 1 ELSE 0 END AS has_photooftheday,
       CASE WHEN list_contains(hashtags, '#fashion') THEN 1 ELSE 0 END AS has_fashion,
       CASE WHEN list_contains(hashtags, '#beautiful') THEN 1 ELSE 0 END AS has_beautiful,
       CASE WHEN list_contains(hashtags, '#happy') THEN 1 ELSE 0 END AS has_happy,
       CASE WHEN list_contains(hashtags, '#cute') THEN 1 ELSE 0 END AS has_cute,
       CASE WHEN list_contains(hashtags, '#followme') THEN 1 ELSE 0 END AS has_followme
FROM social_posts
