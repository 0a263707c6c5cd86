-- Strict caption cleaning with its code-point length and single-space word count.
WITH c AS (SELECT post_id, lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(content, ''), 'https?://[!$-_a-z]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '[^\p{L}\p{N}_ #@]', '', 'g'))) AS cleaned_content FROM social_posts)
SELECT post_id, cleaned_content, CAST(length(cleaned_content) AS INTEGER) AS content_length,
       CAST(len(string_split(cleaned_content, ' ')) AS INTEGER) AS word_count
FROM c
