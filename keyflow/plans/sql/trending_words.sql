-- The 20 words of each day that rose most against the day before.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM line_log),
occ AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, unnest(regexp_extract_all(lower(decode(value)), '[A-Za-z0-9_]+')) AS word FROM rec WHERE value IS NOT NULL),
n AS (SELECT day, word, count(*) AS n FROM occ GROUP BY ALL),
rise AS (
  SELECT a.day, a.word, a.n AS count, COALESCE(b.n, 0) AS previous FROM n a LEFT JOIN n b ON b.word = a.word AND b.day = a.day - 1
  WHERE a.day - 1 IN (SELECT day FROM n)
)
SELECT day, rank, word, count, previous FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count - previous DESC, word) AS rank FROM rise WHERE count > previous) WHERE rank <= 20
