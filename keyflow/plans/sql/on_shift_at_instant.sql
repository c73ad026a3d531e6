-- Drivers on shift at 2026-03-20 12:00 UTC by their last shift event known by then.
WITH -- include: shifts
, last_known AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY driver ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
                 FROM shift_ev WHERE ts <= TIMESTAMPTZ '2026-03-20 12:00:00+00') WHERE rn = 1
)
SELECT driver AS key, CAST(1 AS BIGINT) AS value FROM last_known
WHERE (start_shift IS NOT NULL OR end_shift IS NOT NULL)
  AND (start_shift IS NULL OR start_shift < TIMESTAMPTZ '2026-03-20 12:00:00+00')
  AND (end_shift IS NULL OR end_shift > TIMESTAMPTZ '2026-03-20 12:00:00+00')
