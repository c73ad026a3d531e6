-- Word occurrences keyed by the word.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value FROM line_log WHERE value IS NOT NULL)
SELECT "partition", "offset", w.pos - 1 AS pos, w.key
FROM rec, LATERAL (SELECT unnest(ws) AS key, generate_subscripts(ws, 1) AS pos
                   FROM (SELECT regexp_extract_all(lower(decode(rec.value)), '[A-Za-z0-9_]+') AS ws)) w
