-- Every accepted shift record with whether its shift is active at the record time.
WITH -- include: shifts
SELECT "partition", "offset", CASE WHEN k3 = 'OBJECT' THEN user_id END AS key, ts,
       coalesce(k3 = 'OBJECT' AND (start_shift IS NOT NULL OR end_shift IS NOT NULL)
                AND (start_shift IS NULL OR start_shift < ts) AND (end_shift IS NULL OR end_shift > ts), false) AS active
FROM shift_decoded WHERE NOT bad
