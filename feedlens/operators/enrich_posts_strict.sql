-- The strict enrichment: the 18 post columns and 20 derived columns.
WITH s AS (SELECT *, lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(content, ''), 'https?://[!$-_a-z]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '[^\p{L}\p{N}_ #@]', '', 'g'))) AS cleaned, timezone('UTC', processed_timestamp) AS landed FROM social_posts)
SELECT post_id, user_id, username, content, platform, timestamp, hashtags, mentions, likes, comments, shares, saves,
       location, language, has_image, image_url, sentiment_hint, processed_timestamp,
       cleaned AS cleaned_content, CAST(length(cleaned) AS INTEGER) AS content_length,
       CAST(coalesce(len(hashtags), 0) AS INTEGER) AS hashtag_count, CAST(coalesce(len(mentions), 0) AS INTEGER) AS mention_count,
       (CAST(likes AS BIGINT) + comments + shares + saves) / greatest(likes, 1) AS engagement_rate,
       CAST(hour(landed) AS INTEGER) AS hour_of_day, CAST(dayofweek(landed) + 1 AS INTEGER) AS day_of_week,
       location IS NOT NULL AS has_location, CAST(len(string_split(cleaned, ' ')) AS INTEGER) AS word_count,
       CAST(length(coalesce(content, '')) - length(replace(coalesce(content, ''), '!', '')) AS INTEGER) AS exclamation_count,
       CAST(length(coalesce(content, '')) - length(replace(coalesce(content, ''), '?', '')) AS INTEGER) AS question_count,
       coalesce(list_aggregate(hashtags, 'string_agg', ' '), '') AS hashtag_text,
       CASE WHEN list_contains(hashtags, '#love') THEN 1 ELSE 0 END AS has_love,
       CASE WHEN list_contains(hashtags, '#instagood') THEN 1 ELSE 0 END AS has_instagood,
       CASE WHEN list_contains(hashtags, '#photooftheday') THEN 1 ELSE 0 END AS has_photooftheday,
       CASE WHEN list_contains(hashtags, '#fashion') THEN 1 ELSE 0 END AS has_fashion,
       CASE WHEN list_contains(hashtags, '#beautiful') THEN 1 ELSE 0 END AS has_beautiful,
       CASE WHEN list_contains(hashtags, '#happy') THEN 1 ELSE 0 END AS has_happy,
       CASE WHEN list_contains(hashtags, '#cute') THEN 1 ELSE 0 END AS has_cute,
       CASE WHEN list_contains(hashtags, '#followme') THEN 1 ELSE 0 END AS has_followme
FROM s
