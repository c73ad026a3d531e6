-- Each shift event with the distinct task ids of its driver's task events at or before it.
WITH -- include: tasks
, -- include: shifts
SELECT s."partition", s."offset", s.driver AS key, s.ts, count(DISTINCT t.task_id) AS tasks
FROM shift_ev s JOIN task_ev t ON t.driver = s.driver AND t.ts <= s.ts
GROUP BY 1, 2, 3, 4
