-- Every word of every line under the line's key, with its 0-based position.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM line_log WHERE value IS NOT NULL)
SELECT "partition", "offset", decode(key) AS key, w.pos - 1 AS pos, w.value
FROM rec, LATERAL (SELECT unnest(ws) AS value, generate_subscripts(ws, 1) AS pos
                   FROM (SELECT regexp_extract_all(lower(decode(rec.value)), '[A-Za-z0-9_]+') AS ws)) w
