-- Latest record per topic and key: highest offset per partition, then latest time, then partition.
WITH -- include: results
, per_part AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, key, "partition" ORDER BY "offset" DESC) AS rn
                 FROM res WHERE key IS NOT NULL) WHERE rn = 1
)
SELECT topic, key, value, "partition", "offset", ts AS "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY ts DESC, "partition" DESC) AS rn2 FROM per_part)
WHERE rn2 = 1
