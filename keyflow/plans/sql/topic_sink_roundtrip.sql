-- The final word counts as records: UTF-8 word keys and 8-byte big-endian counts.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value FROM line_log),
wc AS (SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(lower(decode(value)), '[A-Za-z0-9_]+')) AS word
                                     FROM rec WHERE value IS NOT NULL) GROUP BY word)
SELECT 'word-count-output' AS topic, encode(word) AS key, unhex(printf('%016X', n)) AS value FROM wc
