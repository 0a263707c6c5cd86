-- The first five posts by post id and landing time, with cleaned caption, tag count and rate.
SELECT post_id, lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(content, ''), 'https?://[!$-_a-z]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '[^\p{L}\p{N}_ #@]', '', 'g'))) AS cleaned_content, CAST(coalesce(len(hashtags), 0) AS INTEGER) AS hashtag_count,
       (CAST(likes AS BIGINT) + comments + shares + saves) / greatest(likes, 1) AS engagement_rate
FROM social_posts
ORDER BY post_id, processed_timestamp
LIMIT 5
