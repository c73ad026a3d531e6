-- Each line's words, and its tokens with the leading empty token of a separator split.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", lower(decode(value)) AS line FROM line_log WHERE value IS NOT NULL),
w AS (SELECT "partition", "offset", line, regexp_extract_all(line, '[A-Za-z0-9_]+') AS words FROM rec)
SELECT "partition", "offset", words,
       CASE WHEN line = '' OR (NOT regexp_matches(substr(line, 1, 1), '^[A-Za-z0-9_]$') AND len(words) > 0)
            THEN list_prepend('', words) ELSE words END AS tokens
FROM w
