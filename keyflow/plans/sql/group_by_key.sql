-- Task events per driver: count and time span.
WITH -- include: tasks
SELECT driver AS key, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts FROM task_ev GROUP BY 1
