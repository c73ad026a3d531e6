-- The ordered roster fold, evaluated step by step with a recursive walk over each driver's flags.
WITH RECURSIVE -- include: shifts
, flags AS (
  SELECT user_id AS key, row_number() OVER (PARTITION BY user_id ORDER BY ts, "partition", "offset") AS i,
         CASE WHEN (start_shift IS NOT NULL OR end_shift IS NOT NULL) AND (start_shift IS NULL OR start_shift < ts)
                   AND (end_shift IS NULL OR end_shift > ts) THEN 1 ELSE 0 END AS v
  FROM shift_decoded WHERE NOT bad AND k3 = 'OBJECT' AND user_id IS NOT NULL
), walk(key, i, state) AS (
  SELECT key, i, v FROM flags WHERE i = 1
  UNION ALL
  SELECT f.key, f.i, CASE WHEN w.state IS NULL THEN f.v WHEN f.v = 0 THEN NULL ELSE 1 END
  FROM walk w JOIN flags f ON f.key = w.key AND f.i = w.i + 1
), last_step AS (SELECT key, max(i) AS n FROM flags GROUP BY key)
SELECT w.key, CAST(w.state AS BIGINT) AS value FROM walk w JOIN last_step l ON w.key = l.key AND w.i = l.n
WHERE w.state IS NOT NULL
