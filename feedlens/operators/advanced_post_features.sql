-- The strict enrichment plus sentiment, engagement, timing and quality columns.
WITH e AS (
WITH s AS (SELECT *, lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(content, ''), 'https?://[!$-_a-z]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '[^\p{L}\p{N}_ #@]', '', 'g'))) AS cleaned, timezone('UTC', processed_timestamp) AS landed FROM social_posts)
SELECT post_id, user_id, username, content, platform, timestamp, hashtags, mentions, likes, comments, shares, saves,
       location, language, has_image, image_url, sentiment_hint, processed_timestamp,
       cleaned AS cleaned_content, CAST(length(cleaned) AS INTEGER) AS content_length,
       CAST(coalesce(len(hashtags), 0) AS INTEGER) AS hashtag_count, CAST(coalesce(len(mentions), 0) AS INTEGER) AS mention_count,
       (CAST(likes AS BIGINT) + comments + shares + saves) / greatest(likes, 1) AS engagement_rate,
       CAST(hour(landed) AS INTEGER) AS hour_of_day, CAST(dayofweek(landed) + 1 AS INTEGER) AS day_of_week,
       location IS NOT NULL AS has_location, CAST(len(string_split(cleaned, ' ')) AS INTEGER) AS word_count,
       CAST(length(coalesce(content, '')) - length(replace(coalesce(content, ''), '!', '')) AS INTEGER) AS exclamation_count,
       CAST(length(coalesce(content, '')) - length(replace(coalesce(content, ''), '?', '')) AS INTEGER) AS question_count,
       coalesce(list_aggregate(hashtags, 'string_agg', ' '), '') AS hashtag_text,
       CASE WHEN list_contains(hashtags, '#love') THEN 1 ELSE 0 END AS has_love,
       CASE WHEN list_contains(hashtags, '#instagood') THEN 1 ELSE 0 END AS has_instagood,
       CASE WHEN list_contains(hashtags, '#photooftheday') THEN 1 ELSE 0 END AS has_photooftheday,
       CASE WHEN list_contains(hashtags, '#fashion') THEN 1 ELSE 0 END AS has_fashion,
       CASE WHEN list_contains(hashtags, '#beautiful') THEN 1 ELSE 0 END AS has_beautiful,
       CASE WHEN list_contains(hashtags, '#happy') THEN 1 ELSE 0 END AS has_happy,
       CASE WHEN list_contains(hashtags, '#cute') THEN 1 ELSE 0 END AS has_cute,
       CASE WHEN list_contains(hashtags, '#followme') THEN 1 ELSE 0 END AS has_followme
FROM s
),
lex AS (
    SELECT list(lower(term)) FILTER (WHERE list_name IN ('positive_basic', 'positive_extra')) AS pos,
           list(lower(term)) FILTER (WHERE list_name IN ('negative_basic', 'negative_extra')) AS neg
    FROM term_lists
),
w AS (
    SELECT e.*,
           CAST(len(list_filter(regexp_extract_all(lower(coalesce(content, '')), '[\p{L}\p{N}_]+'), lambda x: list_contains(pos, x))) AS INTEGER) AS p,
           CAST(len(list_filter(regexp_extract_all(lower(coalesce(content, '')), '[\p{L}\p{N}_]+'), lambda x: list_contains(neg, x))) AS INTEGER) AS n,
           CAST(likes AS BIGINT) + comments + shares + saves AS total,
           (CAST(floor(epoch_us(timezone('UTC', processed_timestamp)) / 1000000) AS BIGINT)
            - CAST(floor(epoch_us(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(substr(timestamp, 1, 10) || ' ' || regexp_extract(timestamp, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) AS TIMESTAMP) END) / 1000000) AS BIGINT)) / 3600.0 AS age,
           hour(timezone('UTC', processed_timestamp)) AS h, dayofweek(timezone('UTC', processed_timestamp)) AS d
    FROM e, lex
)
SELECT post_id, user_id, username, content, platform, timestamp, hashtags, mentions, likes, comments, shares, saves,
       location, language, has_image, image_url, sentiment_hint, processed_timestamp, cleaned_content, content_length,
       hashtag_count, mention_count, engagement_rate, hour_of_day, day_of_week, has_location, word_count,
       exclamation_count, question_count, hashtag_text, has_love, has_instagood, has_photooftheday, has_fashion,
       has_beautiful, has_happy, has_cute, has_followme,
       p AS positive_word_count, n AS negative_word_count,
       CASE WHEN n = 0 THEN CAST(p AS DOUBLE) ELSE p / n END AS sentiment_ratio,
       age AS hours_since_post,
       total / CASE WHEN age IS NULL OR age < 1 THEN 1.0 ELSE age END AS engagement_velocity,
       likes / greatest(word_count, 1) AS likes_per_word,
       comments / greatest(word_count, 1) AS comments_per_word,
       4 - 4 * (pow(likes / greatest(total, 1), 2) + pow(comments / greatest(total, 1), 2)
                + pow(shares / greatest(total, 1), 2) + pow(saves / greatest(total, 1), 2)) AS engagement_diversity,
       CASE WHEN h BETWEEN 6 AND 9 OR h BETWEEN 19 AND 21 THEN 1 ELSE 0 END AS is_peak_hour,
       CASE WHEN d IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN h BETWEEN 9 AND 17 AND d BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS is_business_hours,
       CASE WHEN word_count >= 10 THEN 1.0 WHEN word_count >= 5 THEN 0.7 WHEN word_count >= 2 THEN 0.4 ELSE 0.1 END::DOUBLE AS caption_quality_score,
       CASE WHEN hashtag_count BETWEEN 3 AND 11 THEN 1.0 WHEN hashtag_count BETWEEN 1 AND 2 OR hashtag_count BETWEEN 12 AND 20 THEN 0.7
            WHEN hashtag_count > 20 THEN 0.3 ELSE 0.1 END::DOUBLE AS hashtag_optimization_score,
       word_count / greatest(hashtag_count, 1) AS text_hashtag_ratio
FROM w
