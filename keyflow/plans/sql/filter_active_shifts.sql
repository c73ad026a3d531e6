-- Shift events active at their own record time.
WITH -- include: shifts
SELECT "partition", "offset", driver AS key, ts FROM shift_ev WHERE active
