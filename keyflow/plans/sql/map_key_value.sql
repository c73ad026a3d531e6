-- Task records keyed by driver with the task id as value.
WITH -- include: tasks
SELECT "partition", "offset", user_id AS key, task_id AS value, ts FROM task_decoded WHERE NOT bad
