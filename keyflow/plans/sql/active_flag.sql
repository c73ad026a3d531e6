-- Each shift event's activity as 1 or 0.
WITH -- include: shifts
SELECT "partition", "offset", driver AS key, ts, CAST(CASE WHEN active THEN 1 ELSE 0 END AS BIGINT) AS value FROM shift_ev
