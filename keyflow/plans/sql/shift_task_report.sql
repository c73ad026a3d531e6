-- Each shift with the tasks and task updates of its driver while it was active.
WITH -- include: tasks
, -- include: shifts
, state AS (
  SELECT id AS shift_id, user_id, start_shift, end_shift
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
        FROM shift_decoded WHERE NOT bad AND k3 = 'OBJECT' AND id <> 0) WHERE rn = 1
)
SELECT shift_id, user_id, start_shift, end_shift, count(DISTINCT t.task_id) AS tasks, count(t.driver) AS updates
FROM state s LEFT JOIN task_ev t ON t.driver = s.user_id AND (start_shift IS NOT NULL OR end_shift IS NOT NULL)
  AND (start_shift IS NULL OR start_shift < t.ts) AND (end_shift IS NULL OR end_shift > t.ts)
GROUP BY ALL
