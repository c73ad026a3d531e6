-- Latest task record per key (raw value), keys whose latest record is a delete dropped.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, key, value FROM task_log WHERE key IS NOT NULL),
per_part AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, "partition" ORDER BY "offset" DESC) AS rn FROM rec) WHERE rn = 1),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, "partition" DESC) AS rn2 FROM per_part) WHERE rn2 = 1)
SELECT decode(key) AS key, value FROM cur WHERE value IS NOT NULL
