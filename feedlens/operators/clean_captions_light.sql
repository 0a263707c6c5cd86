-- Light caption cleaning with its code-point length and non-empty token count.
WITH c AS (SELECT post_id, lower(trim(regexp_replace(regexp_replace(coalesce(content, ''), 'https?://[!$-_a-z]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'))) AS light_content FROM social_posts)
SELECT post_id, light_content, CAST(length(light_content) AS INTEGER) AS content_length,
       CAST(CASE WHEN light_content = '' THEN 0 ELSE len(string_split(light_content, ' ')) END AS INTEGER) AS word_count
FROM c
