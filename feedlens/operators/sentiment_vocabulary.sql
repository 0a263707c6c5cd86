-- Word ids by descending frequency over the strictly cleaned captions; ids start at 2.
WITH words AS (
    SELECT unnest(string_split_regex(lower(lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(content, ''), 'https?://[!$-_a-z]+', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '[^\p{L}\p{N}_ #@]', '', 'g')))), '[ \t\n!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+')) AS word
    FROM social_posts
),
freq AS (SELECT word, count(*)::BIGINT AS frequency FROM words WHERE word <> '' GROUP BY word)
SELECT word, CAST(row_number() OVER (ORDER BY frequency DESC, word) + 1 AS INTEGER) AS id, frequency
FROM freq
ORDER BY frequency DESC, word
LIMIT 9998
