-- Each shift record as a text line of key and value.
SELECT DISTINCT "partition", "offset",
  '[shifts]: ' || coalesce(decode(key), 'null') || ', ' || coalesce(decode(value), 'null') AS line
FROM shift_log
