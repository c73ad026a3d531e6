-- Task and shift records rejected by their decoders, with reason null or malformed.
WITH -- include: tasks
, -- include: shifts
SELECT topic, "partition", "offset", ts, CASE WHEN value IS NULL THEN 'null' ELSE 'malformed' END AS reason, value
FROM task_decoded WHERE bad
UNION ALL
SELECT topic, "partition", "offset", ts, CASE WHEN value IS NULL THEN 'null' ELSE 'malformed' END AS reason, value
FROM shift_decoded WHERE bad
