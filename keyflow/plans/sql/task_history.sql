-- Spells of a task with the same driver and status, by record time; deletes end them.
WITH -- include: tasks
, upd AS (
  SELECT * FROM (
    SELECT decode(key) AS key, ts, value IS NULL AS gone, user_id, status,
      row_number() OVER (PARTITION BY key, ts ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM task_decoded WHERE key IS NOT NULL AND (value IS NULL OR NOT bad)) WHERE rn = 1
), marked AS (
  SELECT *, lead(ts) OVER w AS next_ts,
    CASE WHEN row_number() OVER w = 1 OR lag(gone) OVER w <> gone OR lag(user_id) OVER w IS DISTINCT FROM user_id
      OR lag(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END AS fresh
  FROM upd WINDOW w AS (PARTITION BY key ORDER BY ts)
), runs AS (SELECT *, sum(fresh) OVER (PARTITION BY key ORDER BY ts) AS run FROM marked)
SELECT key, min(ts) AS valid_from, max(next_ts) FILTER (ts = last_ts) AS valid_to, any_value(user_id) AS user_id, any_value(status) AS status
FROM (SELECT *, max(ts) OVER (PARTITION BY key, run) AS last_ts FROM runs WHERE NOT gone) GROUP BY key, run
