-- Per usable task record: -1 for the previous row's driver, +1 for the new row's driver.
WITH -- include: tasks
, usable AS (
  SELECT decode(key) AS k, "partition", "offset", ts, value IS NULL AS deleted, user_id
  FROM task_decoded WHERE key IS NOT NULL AND (value IS NULL OR NOT bad)
), placed AS (
  SELECT *, CASE WHEN min("partition") OVER k <> max("partition") OVER k THEN ts END AS moment FROM usable WINDOW k AS (PARTITION BY k)
), withprev AS (
  SELECT *, lag(deleted) OVER w AS prev_deleted, lag(user_id) OVER w AS prev_user, lag("offset") OVER w AS prev_offset
  FROM placed WINDOW w AS (PARTITION BY k ORDER BY moment, "partition", "offset")
)
SELECT "partition", "offset", prev_user AS grp, -1 AS delta FROM withprev
WHERE prev_offset IS NOT NULL AND NOT prev_deleted AND prev_user IS NOT NULL
UNION ALL
SELECT "partition", "offset", user_id AS grp, 1 AS delta FROM withprev WHERE NOT deleted AND user_id IS NOT NULL
