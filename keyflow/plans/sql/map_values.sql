-- Each text record with its lower-cased line.
SELECT DISTINCT "partition", "offset", decode(key) AS key, lower(decode(value)) AS value FROM line_log
