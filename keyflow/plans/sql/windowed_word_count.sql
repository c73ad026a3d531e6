-- Word occurrences per 1 s window starting at every multiple of 500 ms.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM line_log),
occ AS (
  SELECT epoch_us(ts) AS us, unnest(regexp_extract_all(lower(decode(value)), '[A-Za-z0-9_]+')) AS word
  FROM rec WHERE value IS NOT NULL
),
w AS (SELECT word, (us // 500000 - h) * 500000 AS start_us FROM occ, (VALUES (0), (1)) hops(h))
SELECT word, make_timestamptz(start_us) AS start, make_timestamptz(start_us + 1000000) AS "end", count(*) AS count
FROM w GROUP BY word, start_us
