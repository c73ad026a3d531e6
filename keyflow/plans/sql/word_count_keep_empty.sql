-- Word count plus the leading empty token of a separator split.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", lower(decode(value)) AS line FROM line_log WHERE value IS NOT NULL),
toks AS (
  SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM rec
  UNION ALL
  SELECT '' AS word FROM rec
  WHERE line = '' OR (NOT regexp_matches(substr(line, 1, 1), '^[A-Za-z0-9_]$')
                      AND len(regexp_extract_all(line, '[A-Za-z0-9_]+')) > 0)
)
SELECT word, count(*) AS count FROM toks GROUP BY word
