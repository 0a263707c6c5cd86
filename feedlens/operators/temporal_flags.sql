-- Peak-hour, weekend and business-hours flags of the UTC landing time.
WITH t AS (
    SELECT post_id, hour(timezone('UTC', processed_timestamp)) AS h, dayofweek(timezone('UTC', processed_timestamp)) AS d
    FROM social_posts
)
SELECT post_id,
       CASE WHEN h BETWEEN 6 AND 9 OR h BETWEEN 19 AND 21 THEN 1 ELSE 0 END AS is_peak_hour,
       CASE WHEN d IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN h BETWEEN 9 AND 17 AND d BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS is_business_hours
FROM t
