-- Drivers whose last shift event is active, valued by the distinct task ids of the
-- task events at or before it (ties on time: tasks first).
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
