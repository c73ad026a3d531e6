-- Result records with exactly 8-byte or null values, decoded.
WITH -- include: results
SELECT topic, "partition", "offset", ts, k AS key, v AS value FROM res WHERE NOT wrong
