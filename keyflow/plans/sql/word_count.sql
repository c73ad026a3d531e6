-- Occurrences of each word: maximal ASCII [A-Za-z0-9_] runs of the lower-cased line.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value FROM line_log)
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(decode(value)), '[A-Za-z0-9_]+')) AS word FROM rec WHERE value IS NOT NULL)
GROUP BY word
