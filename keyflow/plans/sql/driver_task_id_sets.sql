-- The ascending distinct task ids of each driver.
WITH -- include: tasks
SELECT driver AS key, list_sort(list(DISTINCT task_id)) AS task_ids FROM task_ev WHERE task_id IS NOT NULL GROUP BY 1
