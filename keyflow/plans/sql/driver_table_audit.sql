-- Keys whose published value differs from the recomputed one, or that only one side holds.
SELECT key, p.value AS published, e.value AS expected FROM (
WITH -- include: results
, ok AS (SELECT * FROM res WHERE topic = 'driver-activity-qstore2-changelog' AND key IS NOT NULL AND NOT wrong),
per_part AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, "partition" ORDER BY "offset" DESC) AS rn FROM ok) WHERE rn = 1
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY ts DESC, "partition" DESC) AS rn2 FROM per_part) WHERE rn2 = 1
)
SELECT k AS key, v AS value FROM cur WHERE v IS NOT NULL
) p FULL JOIN (
WITH -- include: tasks
, -- include: shifts
, last_shift AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY driver ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
                 FROM shift_ev) WHERE rn = 1
), counted AS (
  SELECT s.driver, s.active, count(DISTINCT t.task_id) AS n, count(t.driver) AS any_task
  FROM last_shift s JOIN task_ev t ON t.driver = s.driver AND t.ts <= s.ts
  GROUP BY s.driver, s.active
)
SELECT driver AS key, n AS value FROM counted WHERE active AND n > 0
) e USING (key) WHERE p.value IS DISTINCT FROM e.value
