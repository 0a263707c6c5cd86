-- Engagement total, rate per like, per-word rates and spread across the four counters.
WITH c AS (
    SELECT post_id, likes, comments, shares, saves,
           CAST(likes AS BIGINT) + comments + shares + saves AS total,
           len(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(content, ''), 'https?://[!$-_a-z]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '[^\p{L}\p{N}_ #@]', '', 'g'))), ' ')) AS wc
    FROM social_posts
)
SELECT post_id, total AS total_engagement, total / greatest(likes, 1) AS engagement_rate,
       likes / greatest(wc, 1) AS likes_per_word, comments / greatest(wc, 1) AS comments_per_word,
       4 - 4 * (pow(likes / greatest(total, 1), 2) + pow(comments / greatest(total, 1), 2)
                + pow(shares / greatest(total, 1), 2) + pow(saves / greatest(total, 1), 2)) AS engagement_diversity
FROM c
