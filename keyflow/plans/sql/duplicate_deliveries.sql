-- Rows beyond the first per record, and records beyond the first per equal (key, value, timestamp).
WITH logs AS (
  SELECT topic, "partition", "offset", key, value, "timestamp" FROM task_log UNION ALL
  SELECT topic, "partition", "offset", key, value, "timestamp" FROM shift_log UNION ALL
  SELECT topic, "partition", "offset", key, value, "timestamp" FROM line_log UNION ALL
  SELECT topic, "partition", "offset", key, value, "timestamp" FROM result_log
), rec AS (SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
                  any_value("timestamp") AS ts, count(*) AS copies FROM logs GROUP BY 1, 2, 3),
rep AS (SELECT topic, sum(copies - 1) AS replayed_rows FROM rec GROUP BY 1),
ret AS (SELECT topic, sum(n - 1) AS retried_records FROM (
          SELECT topic, count(*) AS n FROM rec GROUP BY topic, key, value, ts) GROUP BY 1)
SELECT topic, CAST(replayed_rows AS BIGINT) AS replayed_rows, CAST(retried_records AS BIGINT) AS retried_records
FROM rep JOIN ret USING (topic)
