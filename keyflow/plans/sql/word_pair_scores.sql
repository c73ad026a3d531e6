-- Neighbouring words of each line with the base-2 logarithm of their count against chance.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value FROM line_log),
w AS (SELECT regexp_extract_all(lower(decode(value)), '[A-Za-z0-9_]+') AS w FROM rec WHERE value IS NOT NULL),
p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM w WHERE len(w) > 1),
c AS (SELECT p[1] AS first, p[2] AS second, count(*) AS count FROM p GROUP BY ALL)
SELECT first, second, count, log2(count * sum(count) OVER () / (sum(count) OVER (PARTITION BY first)::DOUBLE * sum(count) OVER (PARTITION BY second))) AS score FROM c
