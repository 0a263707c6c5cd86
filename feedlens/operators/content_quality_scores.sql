-- Caption length and hashtag step scores and words per hashtag.
WITH c AS (
    SELECT post_id, len(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(content, ''), 'https?://[!$-_a-z]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '[^\p{L}\p{N}_ #@]', '', 'g'))), ' ')) AS wc, coalesce(len(hashtags), 0) AS hc FROM social_posts
)
SELECT post_id,
       CASE WHEN wc >= 10 THEN 1.0 WHEN wc >= 5 THEN 0.7 WHEN wc >= 2 THEN 0.4 ELSE 0.1 END::DOUBLE AS caption_quality_score,
       CASE WHEN hc BETWEEN 3 AND 11 THEN 1.0 WHEN hc BETWEEN 1 AND 2 OR hc BETWEEN 12 AND 20 THEN 0.7
            WHEN hc > 20 THEN 0.3 ELSE 0.1 END::DOUBLE AS hashtag_optimization_score,
       wc / greatest(hc, 1) AS text_hashtag_ratio
FROM c
