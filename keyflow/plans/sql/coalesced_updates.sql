-- Per word and one-second interval, the word's count after its last update in that interval.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM line_log WHERE value IS NOT NULL),
occ AS (SELECT epoch_us(ts) // 1000000 AS sec, unnest(regexp_extract_all(lower(decode(value)), '[A-Za-z0-9_]+')) AS word FROM rec),
per AS (SELECT word, sec, count(*) AS n FROM occ GROUP BY 1, 2)
SELECT word, make_timestamptz(sec * 1000000) AS start,
       CAST(sum(n) OVER (PARTITION BY word ORDER BY sec) AS BIGINT) AS count
FROM per
