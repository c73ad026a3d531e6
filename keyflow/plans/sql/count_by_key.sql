-- Task events per driver.
WITH -- include: tasks
SELECT driver AS key, count(*) AS value FROM task_ev GROUP BY 1
