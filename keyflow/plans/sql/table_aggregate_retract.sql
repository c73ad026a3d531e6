-- Current row per task key (highest offset; across partitions latest time, then partition),
-- skipping records whose non-null value is rejected; counted per driver.
WITH -- include: tasks
, usable AS (
  SELECT decode(key) AS k, "partition", "offset", ts, value, user_id
  FROM task_decoded WHERE key IS NOT NULL AND (value IS NULL OR NOT bad)
), placed AS (
  SELECT *, CASE WHEN min("partition") OVER k <> max("partition") OVER k THEN ts END AS moment FROM usable WINDOW k AS (PARTITION BY k)
), current_row AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY moment DESC, "partition" DESC, "offset" DESC) AS rn FROM placed) WHERE rn = 1
)
SELECT user_id AS key, count(*) AS value FROM current_row WHERE value IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
