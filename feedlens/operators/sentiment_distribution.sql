-- Rows per exact, non-NULL label.
SELECT sentiment_hint AS label, count(*)::BIGINT AS count
FROM social_posts WHERE sentiment_hint IS NOT NULL GROUP BY 1
