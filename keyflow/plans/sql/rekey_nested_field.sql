-- Accepted shift records keyed by the nested shift user id.
WITH -- include: shifts
SELECT "partition", "offset", CASE WHEN k3 = 'OBJECT' THEN user_id END AS key, shift_id, ts FROM shift_decoded WHERE NOT bad
