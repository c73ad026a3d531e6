-- Per driver, digests of task events: each opens with the first event an hour or more after the last one opened.
WITH RECURSIVE -- include: tasks
, opened AS (
  SELECT driver, min(ts) AS start FROM task_ev GROUP BY driver
  UNION ALL
  SELECT o.driver, (SELECT min(ts) FROM task_ev t WHERE t.driver = o.driver AND t.ts >= o.start + INTERVAL 1 HOUR) AS start
  FROM opened o WHERE EXISTS (SELECT 1 FROM task_ev t WHERE t.driver = o.driver AND t.ts >= o.start + INTERVAL 1 HOUR)
)
SELECT o.driver AS key, o.start, max(t.ts) AS end, count(*) AS updates, count(DISTINCT t.task_id) AS tasks
FROM opened o JOIN task_ev t ON t.driver = o.driver AND t.ts >= o.start AND t.ts < o.start + INTERVAL 1 HOUR
GROUP BY o.driver, o.start
