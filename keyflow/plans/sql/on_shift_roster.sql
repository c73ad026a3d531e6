-- Drivers whose last shift event by (ts, partition, offset) is active.
WITH -- include: shifts
SELECT driver AS key, CAST(1 AS BIGINT) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY driver ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn FROM shift_ev)
WHERE rn = 1 AND active
