-- Every result record: 8-byte values decoded, null kept, anything else 0.
WITH -- include: results
SELECT topic, "partition", "offset", k AS key, CASE WHEN value IS NULL THEN NULL WHEN wrong THEN 0 ELSE v END AS value FROM res
