-- The running count of each word after each of its occurrences.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM line_log WHERE value IS NOT NULL),
occ AS (
  SELECT "partition", "offset", ts, w.pos - 1 AS pos, w.word
  FROM rec, LATERAL (SELECT unnest(ws) AS word, generate_subscripts(ws, 1) AS pos
                     FROM (SELECT regexp_extract_all(lower(decode(value)), '[A-Za-z0-9_]+') AS ws)) w
)
SELECT word, "partition", "offset", CAST(pos AS INTEGER) AS pos, ts,
       row_number() OVER (PARTITION BY word ORDER BY ts, "partition", "offset", pos) AS count
FROM occ
