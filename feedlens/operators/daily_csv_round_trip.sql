-- The daily CSV folders read back: the flat features with the processing date of the run.
WITH f AS (
WITH lex AS (
    SELECT list(DISTINCT term) FILTER (WHERE list_name = 'positive_basic') AS pos,
           list(DISTINCT term) FILTER (WHERE list_name = 'negative_basic') AS neg
    FROM term_lists
),
f AS (
    SELECT *, lower(trim(regexp_replace(regexp_replace(coalesce(content, ''), 'https?://[!$-_a-z]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'))) AS light, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END AS e,
           coalesce(likes, 0) AS l0, coalesce(comments, 0) AS c0, coalesce(shares, 0) AS sh0, coalesce(saves, 0) AS sv0
    FROM social_posts
)
SELECT post_id, username, content, light AS cleaned_content, CAST(length(light) AS INTEGER) AS content_length,
       CAST(CASE WHEN light = '' THEN 0 ELSE len(string_split(light, ' ')) END AS INTEGER) AS word_count,
       CAST(coalesce(len(hashtags), 0) AS INTEGER) AS hashtag_count, CAST(coalesce(len(mentions), 0) AS INTEGER) AS mention_count,
       l0 AS likes, c0 AS comments, sh0 AS shares, sv0 AS saves, location, timestamp, sentiment_hint,
       CAST(l0 AS BIGINT) + c0 + sh0 + sv0 AS total_engagement,
       (CAST(l0 AS BIGINT) + c0 + sh0 + sv0) / greatest(l0, 1) AS engagement_rate,
       CAST(length(coalesce(content, '')) - length(replace(coalesce(content, ''), '!', '')) AS INTEGER) AS exclamation_count,
       CAST(length(coalesce(content, '')) - length(replace(coalesce(content, ''), '?', '')) AS INTEGER) AS question_count,
       CAST(len(list_filter(pos, lambda t: contains(light, t))) AS INTEGER) AS positive_word_count,
       CAST(len(list_filter(neg, lambda t: contains(light, t))) AS INTEGER) AS negative_word_count,
       CAST(hour(e) AS INTEGER) AS hour_of_day, CAST(isodow(e) - 1 AS INTEGER) AS day_of_week
FROM f, lex
)
SELECT *, DATE '2025-06-29' AS batch_date FROM f
