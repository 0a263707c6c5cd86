-- Whitespace tokens of the caption that start with '#', in order.
SELECT post_id,
       list_filter(regexp_split_to_array(coalesce(content, ''), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: starts_with(t, '#')) AS caption_tags
FROM social_posts
