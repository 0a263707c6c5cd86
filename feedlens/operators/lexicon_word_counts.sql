-- Whole-word lexicon counts: word-character runs of the lowercased caption equal to a term.
WITH lex AS (
    SELECT list(lower(term)) FILTER (WHERE list_name IN ('positive_basic', 'positive_extra')) AS pos,
           list(lower(term)) FILTER (WHERE list_name IN ('negative_basic', 'negative_extra')) AS neg
    FROM term_lists
),
w AS (SELECT post_id, regexp_extract_all(lower(coalesce(content, '')), '[\p{L}\p{N}_]+') AS words FROM social_posts),
c AS (
    SELECT post_id, CAST(len(list_filter(words, lambda x: list_contains(pos, x))) AS INTEGER) AS p,
           CAST(len(list_filter(words, lambda x: list_contains(neg, x))) AS INTEGER) AS n
    FROM w, lex
)
SELECT post_id, p AS positive_word_count, n AS negative_word_count,
       CASE WHEN n = 0 THEN CAST(p AS DOUBLE) ELSE p / n END AS sentiment_ratio
FROM c
