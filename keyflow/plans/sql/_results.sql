-- Result records once each, with the key as text and the 8-byte value decoded (wrong lengths flagged).
res_rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, key, value FROM result_log
),
res AS (
  SELECT *, decode(key) AS k, value IS NOT NULL AND octet_length(value) <> 8 AS wrong,
    CASE WHEN octet_length(value) = 8 THEN
      CAST(CAST(CAST(('0x' || hex(value)) AS UBIGINT) AS HUGEINT)
           - CASE WHEN CAST(('0x' || hex(value)) AS UBIGINT) >= CAST(9223372036854775808 AS UBIGINT)
                  THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) END AS v
  FROM res_rec
)
