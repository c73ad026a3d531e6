-- Rows passing each stage of the word count.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value FROM line_log),
lines AS (SELECT * FROM rec WHERE value IS NOT NULL),
tok AS (SELECT unnest(regexp_extract_all(lower(decode(value)), '[A-Za-z0-9_]+')) AS word FROM lines)
SELECT 'records' AS stage, (SELECT count(*) FROM rec) AS "rows"
UNION ALL SELECT 'lines', (SELECT count(*) FROM lines)
UNION ALL SELECT 'tokens', (SELECT count(*) FROM tok)
UNION ALL SELECT 'words', (SELECT count(DISTINCT word) FROM tok)
