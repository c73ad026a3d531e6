-- Parsed start, end and creation times of every accepted shift event with a shift object.
WITH -- include: shifts
SELECT "partition", "offset", start_shift, end_shift, created_at FROM shift_decoded WHERE NOT bad AND k3 = 'OBJECT'
