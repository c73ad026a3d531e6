-- The driver table from its changelog topic: current record per key, deletes dropped.
WITH -- include: results
, ok AS (SELECT * FROM res WHERE topic = 'driver-activity-qstore2-changelog' AND key IS NOT NULL AND NOT wrong),
per_part AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, "partition" ORDER BY "offset" DESC) AS rn FROM ok) WHERE rn = 1
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY ts DESC, "partition" DESC) AS rn2 FROM per_part) WHERE rn2 = 1
)
SELECT k AS key, v AS value FROM cur WHERE v IS NOT NULL
