-- One upsert or delete per shift event that has an earlier task event of its driver.
WITH -- include: tasks
, -- include: shifts
, valued AS (
  SELECT s.driver, s.ts, s."partition", s."offset", s.active, count(DISTINCT t.task_id) AS n
  FROM shift_ev s JOIN task_ev t ON t.driver = s.driver AND t.ts <= s.ts
  GROUP BY 1, 2, 3, 4, 5
)
SELECT driver AS key, CASE WHEN active AND n > 0 THEN 'upsert' ELSE 'delete' END AS op,
       CASE WHEN active AND n > 0 THEN n END AS value, ts, "partition", "offset"
FROM valued
