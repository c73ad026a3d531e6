-- Records and value bytes per topic and day over all record logs, each record once.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM task_log
  UNION SELECT topic, "partition", "offset", "timestamp", value FROM shift_log
  UNION SELECT topic, "partition", "offset", "timestamp", value FROM line_log
  UNION SELECT topic, "partition", "offset", "timestamp", value FROM result_log
)
SELECT topic, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records, COALESCE(sum(octet_length(value)), 0)::BIGINT AS value_bytes FROM rec GROUP BY ALL
