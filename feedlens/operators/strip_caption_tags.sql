-- Caption prose without hashtags and mentions.
SELECT post_id,
       trim(regexp_replace(regexp_replace(regexp_replace(coalesce(content, ''), '#[\p{L}\p{N}_]+', '', 'g'),
            '@[\p{L}\p{N}_]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS prose
FROM social_posts
