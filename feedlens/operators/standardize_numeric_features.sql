-- The eleven numeric model inputs as z-scores with the population deviation.
WITH raw AS (
    SELECT post_id,
           CAST(length(lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(content, ''), 'https?://[!$-_a-z]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '[^\p{L}\p{N}_ #@]', '', 'g')))) AS DOUBLE) AS content_length,
           CAST(coalesce(len(hashtags), 0) AS DOUBLE) AS hashtag_count,
           CAST(coalesce(len(mentions), 0) AS DOUBLE) AS mention_count,
           CAST(len(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(content, ''), 'https?://[!$-_a-z]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '[^\p{L}\p{N}_ #@]', '', 'g'))), ' ')) AS DOUBLE) AS word_count,
           CAST(length(coalesce(content, '')) - length(replace(coalesce(content, ''), '!', '')) AS DOUBLE) AS exclamation_count,
           CAST(coalesce(likes, 0) AS DOUBLE) AS likes, CAST(coalesce(comments, 0) AS DOUBLE) AS comments,
           CAST(coalesce(shares, 0) AS DOUBLE) AS shares, CAST(coalesce(saves, 0) AS DOUBLE) AS saves,
           CAST(hour(timezone('UTC', processed_timestamp)) AS DOUBLE) AS hour_of_day,
           CAST(dayofweek(timezone('UTC', processed_timestamp)) + 1 AS DOUBLE) AS day_of_week
    FROM social_posts
),
z AS (
    SELECT *,
           avg(content_length) OVER () AS m1, stddev_pop(content_length) OVER () AS s1,
           avg(hashtag_count) OVER () AS m2, stddev_pop(hashtag_count) OVER () AS s2,
           avg(mention_count) OVER () AS m3, stddev_pop(mention_count) OVER () AS s3,
           avg(word_count) OVER () AS m4, stddev_pop(word_count) OVER () AS s4,
           avg(exclamation_count) OVER () AS m5, stddev_pop(exclamation_count) OVER () AS s5,
           avg(likes) OVER () AS m6, stddev_pop(likes) OVER () AS s6,
           avg(comments) OVER () AS m7, stddev_pop(comments) OVER () AS s7,
           avg(shares) OVER () AS m8, stddev_pop(shares) OVER () AS s8,
           avg(saves) OVER () AS m9, stddev_pop(saves) OVER () AS s9,
           avg(hour_of_day) OVER () AS m10, stddev_pop(hour_of_day) OVER () AS s10,
           avg(day_of_week) OVER () AS m11, stddev_pop(day_of_week) OVER () AS s11
    FROM raw
)
SELECT post_id,
       CASE WHEN s1 > 0 THEN (content_length - m1) / s1 ELSE 0 END AS content_length,
       CASE WHEN s2 > 0 THEN (hashtag_count - m2) / s2 ELSE 0 END AS hashtag_count,
       CASE WHEN s3 > 0 THEN (mention_count - m3) / s3 ELSE 0 END AS mention_count,
       CASE WHEN s4 > 0 THEN (word_count - m4) / s4 ELSE 0 END AS word_count,
       CASE WHEN s5 > 0 THEN (exclamation_count - m5) / s5 ELSE 0 END AS exclamation_count,
       CASE WHEN s6 > 0 THEN (likes - m6) / s6 ELSE 0 END AS likes,
       CASE WHEN s7 > 0 THEN (comments - m7) / s7 ELSE 0 END AS comments,
       CASE WHEN s8 > 0 THEN (shares - m8) / s8 ELSE 0 END AS shares,
       CASE WHEN s9 > 0 THEN (saves - m9) / s9 ELSE 0 END AS saves,
       CASE WHEN s10 > 0 THEN (hour_of_day - m10) / s10 ELSE 0 END AS hour_of_day,
       CASE WHEN s11 > 0 THEN (day_of_week - m11) / s11 ELSE 0 END AS day_of_week
FROM z
