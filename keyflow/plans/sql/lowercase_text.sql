-- Each decoded line lower-cased.
SELECT DISTINCT "partition", "offset", lower(decode(value)) AS value FROM line_log
