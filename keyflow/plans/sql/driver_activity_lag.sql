-- Per partition of the task and shift logs: the group's position, what lies beyond it and how recent both are.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM task_log WHERE topic = 'tasks'
  UNION SELECT topic, "partition", "offset", "timestamp" FROM shift_log WHERE topic = 'shifts'
), pos AS (
  SELECT topic, "partition", max(next_offset) AS position FROM offset_commits WHERE consumer_group = 'driver-activity' GROUP BY ALL
)
SELECT topic, "partition", position, count(*) FILTER (position IS NULL OR "offset" >= position) AS pending,
  max(ts) FILTER ("offset" < position) AS applied_ts, max(ts) AS log_ts
FROM rec LEFT JOIN pos USING (topic, "partition") GROUP BY ALL
