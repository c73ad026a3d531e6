-- The last event of each non-zero shift id.
WITH -- include: shifts
SELECT id AS shift_id, user_id, start_shift, end_shift, ts
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
      FROM shift_decoded WHERE NOT bad AND k3 = 'OBJECT' AND id <> 0)
WHERE rn = 1
