-- Text records whose later hopping window ended by the partition's watermark (earlier max minus one day).
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM line_log),
seen AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 DAY AS watermark FROM rec)
SELECT "partition", "offset", ts, watermark FROM seen
WHERE watermark IS NOT NULL AND make_timestamptz((epoch_us(ts) // 500000 + 2) * 500000) <= watermark
