-- Active shift events with an earlier task event of their driver, valued by the distinct task ids by then.
WITH -- include: tasks
, -- include: shifts
SELECT s."partition", s."offset", s.driver AS key, count(DISTINCT t.task_id) AS value
FROM shift_ev s JOIN task_ev t ON t.driver = s.driver AND t.ts <= s.ts
WHERE s.active
GROUP BY 1, 2, 3
