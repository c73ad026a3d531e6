-- The driver table's changelog as upserts and deletes.
WITH -- include: results
SELECT "partition", "offset", ts, k AS key, CASE WHEN v IS NULL THEN 'delete' ELSE 'upsert' END AS op, v AS value
FROM res WHERE topic = 'driver-activity-qstore2-changelog' AND NOT wrong
