-- Missing post values replaced by neutral defaults.
SELECT post_id, coalesce(user_id, '') AS user_id, coalesce(username, '') AS username,
       coalesce(content, '') AS content, coalesce(platform, '') AS platform, coalesce(timestamp, '') AS timestamp,
       coalesce(hashtags, []::VARCHAR[]) AS hashtags, coalesce(mentions, []::VARCHAR[]) AS mentions,
       coalesce(likes, 0) AS likes, coalesce(comments, 0) AS comments, coalesce(shares, 0) AS shares,
       coalesce(saves, 0) AS saves, coalesce(location, '') AS location, coalesce(language, '') AS language,
       coalesce(has_image, false) AS has_image, coalesce(image_url, '') AS image_url,
       coalesce(sentiment_hint, 'neutral') AS sentiment_hint, processed_timestamp
FROM social_posts
