-- Task and shift records at or after the driver-activity group's greatest committed position.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset" FROM (
  SELECT topic, "partition", "offset" FROM task_log UNION ALL SELECT topic, "partition", "offset" FROM shift_log)),
pos AS (SELECT topic, "partition", max(next_offset) AS next_offset FROM offset_commits
        WHERE consumer_group = 'driver-activity' GROUP BY 1, 2)
SELECT r.topic, r."partition", r."offset" FROM rec r LEFT JOIN pos p USING (topic, "partition")
WHERE p.next_offset IS NULL OR r."offset" >= p.next_offset
