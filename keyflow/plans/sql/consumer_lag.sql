-- Committed position per group and partition against the end of each partition's log.
WITH logs AS (
  SELECT topic, "partition", "offset" FROM task_log UNION ALL SELECT topic, "partition", "offset" FROM shift_log
  UNION ALL SELECT topic, "partition", "offset" FROM line_log UNION ALL SELECT topic, "partition", "offset" FROM result_log
), ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM logs GROUP BY 1, 2),
c AS (SELECT consumer_group, topic, "partition", max(next_offset) AS committed FROM offset_commits GROUP BY 1, 2, 3)
SELECT c.consumer_group, c.topic, c."partition", c.committed, e.end_offset,
       CASE WHEN e.end_offset IS NOT NULL THEN greatest(e.end_offset - c.committed, 0) END AS lag
FROM c LEFT JOIN ends e USING (topic, "partition")
