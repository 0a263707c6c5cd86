-- Distinct short-lexicon terms found as substrings of the lightly cleaned caption.
WITH lex AS (
    SELECT list(DISTINCT term) FILTER (WHERE list_name = 'positive_basic') AS pos,
           list(DISTINCT term) FILTER (WHERE list_name = 'negative_basic') AS neg
    FROM term_lists
),
l AS (SELECT post_id, lower(trim(regexp_replace(regexp_replace(coalesce(content, ''), 'https?://[!$-_a-z]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'))) AS light FROM social_posts)
SELECT post_id, CAST(len(list_filter(pos, lambda t: contains(light, t))) AS INTEGER) AS positive_word_count,
       CAST(len(list_filter(neg, lambda t: contains(light, t))) AS INTEGER) AS negative_word_count
FROM l, lex
