-- Labels (NULL as neutral) and their index in code-point order.
WITH l AS (SELECT post_id, coalesce(sentiment_hint, 'neutral') AS label FROM social_posts)
SELECT post_id, label, CAST(dense_rank() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index FROM l
