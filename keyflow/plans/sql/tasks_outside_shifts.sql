-- Task events that no shift of their driver covers.
WITH -- include: tasks
, -- include: shifts
, state AS (
  SELECT id AS shift_id, user_id, start_shift, end_shift
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
        FROM shift_decoded WHERE NOT bad AND k3 = 'OBJECT' AND id <> 0) WHERE rn = 1
)
SELECT "partition", "offset", ts, task_id, driver AS user_id FROM task_ev t
WHERE NOT EXISTS (SELECT 1 FROM state s WHERE t.driver = s.user_id AND (start_shift IS NOT NULL OR end_shift IS NOT NULL)
  AND (start_shift IS NULL OR start_shift < t.ts) AND (end_shift IS NULL OR end_shift > t.ts))
