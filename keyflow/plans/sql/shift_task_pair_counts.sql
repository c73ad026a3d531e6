-- Pairs of an active shift event and a task event of one driver at most an hour apart.
WITH -- include: tasks
, -- include: shifts
SELECT s.driver AS key, count(*) AS value
FROM shift_ev s JOIN task_ev t
  ON s.driver = t.driver AND t.ts BETWEEN s.ts - INTERVAL 1 HOUR AND s.ts + INTERVAL 1 HOUR
WHERE s.active
GROUP BY 1
