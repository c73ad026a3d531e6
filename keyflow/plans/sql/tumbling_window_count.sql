-- Word occurrences per epoch-aligned 60 s window.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM line_log),
occ AS (
  SELECT epoch_us(ts) AS us, unnest(regexp_extract_all(lower(decode(value)), '[A-Za-z0-9_]+')) AS word
  FROM rec WHERE value IS NOT NULL
)
SELECT word, make_timestamptz((us // 60000000) * 60000000) AS start,
       make_timestamptz((us // 60000000) * 60000000 + 60000000) AS "end", count(*) AS count
FROM occ GROUP BY word, us // 60000000
