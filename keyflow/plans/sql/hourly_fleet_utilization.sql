-- Per hour with any record: drivers with a shift in it, those of them with a task event, and the distinct tasks.
WITH -- include: tasks
, -- include: shifts
, state AS (
  SELECT id AS shift_id, user_id, start_shift, end_shift
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
        FROM shift_decoded WHERE NOT bad AND k3 = 'OBJECT' AND id <> 0) WHERE rn = 1
), hours AS (
  SELECT DISTINCT date_trunc('hour', ts) AS hour FROM (SELECT ts FROM task_decoded WHERE NOT bad UNION ALL SELECT ts FROM shift_decoded WHERE NOT bad)
), staff AS (
  SELECT DISTINCT hour, user_id FROM hours, state
  WHERE user_id IS NOT NULL AND (start_shift IS NOT NULL OR end_shift IS NOT NULL)
    AND (start_shift IS NULL OR start_shift < hour + INTERVAL 1 HOUR) AND (end_shift IS NULL OR end_shift > hour)
    AND (start_shift IS NULL OR end_shift IS NULL OR start_shift < end_shift)
), work AS (SELECT DISTINCT date_trunc('hour', ts) AS hour, driver, task_id FROM task_ev)
SELECT hour, (SELECT count(*) FROM staff s WHERE s.hour = h.hour) AS on_shift,
  (SELECT count(DISTINCT driver) FROM work w JOIN staff s ON s.hour = w.hour AND s.user_id = w.driver WHERE w.hour = h.hour) AS busy,
  (SELECT count(DISTINCT task_id) FROM work w WHERE w.hour = h.hour) AS tasks
FROM hours h
