-- Accepted task records with their typed fields.
WITH -- include: tasks
SELECT "partition", "offset", ts, decode(key) AS key, task_id, merchant_id, user_id, status,
       CASE WHEN k5 = 'ARRAY' THEN json_extract_string(j, '$.team_ids[*]') END AS team_ids,
       request_id, last_assigned_time
FROM task_decoded WHERE NOT bad
