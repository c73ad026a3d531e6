-- Task records once each, unchanged.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestamp_type FROM task_log
