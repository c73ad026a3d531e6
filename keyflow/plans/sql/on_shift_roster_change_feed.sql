-- An upsert for every active shift event and a delete for every inactive one.
WITH -- include: shifts
SELECT "partition", "offset", ts, driver AS key, CASE WHEN active THEN 'upsert' ELSE 'delete' END AS op,
       CASE WHEN active THEN CAST(1 AS BIGINT) END AS value
FROM shift_ev
