-- The task_id of every decoded task record and the shift_id of every decoded shift record.
WITH -- include: tasks
, -- include: shifts
SELECT topic, "partition", "offset", task_id AS id FROM task_decoded WHERE NOT bad
UNION ALL
SELECT topic, "partition", "offset", shift_id AS id FROM shift_decoded WHERE NOT bad
