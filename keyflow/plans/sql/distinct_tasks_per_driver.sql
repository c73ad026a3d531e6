-- Distinct non-null task ids per driver.
WITH -- include: tasks
SELECT driver AS key, count(DISTINCT task_id) AS value FROM task_ev WHERE task_id IS NOT NULL GROUP BY 1
