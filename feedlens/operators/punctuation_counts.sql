-- Exclamation and question marks per raw caption.
SELECT post_id,
       CAST(length(coalesce(content, '')) - length(replace(coalesce(content, ''), '!', '')) AS INTEGER) AS exclamation_count,
       CAST(length(coalesce(content, '')) - length(replace(coalesce(content, ''), '?', '')) AS INTEGER) AS question_count
FROM social_posts
