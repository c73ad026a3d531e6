-- Distinct tasks, drivers and shifts per merchant and day, and per merchant.
WITH -- include: tasks
, -- include: shifts
, ev AS (
  SELECT COALESCE(merchant_id, 0) AS merchant_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, task_id, user_id AS driver, NULL AS shift_id FROM task_decoded WHERE NOT bad
  UNION ALL
  SELECT COALESCE(merchant_id_v, 0), CAST(ts AT TIME ZONE 'UTC' AS DATE), NULL, user_id, NULLIF(shift_id, 0) FROM shift_decoded WHERE NOT bad
)
SELECT merchant_id, day, count(DISTINCT task_id) AS tasks, count(DISTINCT driver) AS drivers, count(DISTINCT shift_id) AS shifts
FROM ev GROUP BY GROUPING SETS ((merchant_id, day), (merchant_id))
