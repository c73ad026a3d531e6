-- Text records with key and value decoded from UTF-8.
SELECT DISTINCT "partition", "offset", "timestamp" AS ts, decode(key) AS key, decode(value) AS value FROM line_log
