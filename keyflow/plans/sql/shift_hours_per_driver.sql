-- Hours on shift per driver and UTC day from each shift's last event, overlaps merged.
WITH -- include: shifts
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
                 FROM shift_decoded WHERE NOT bad AND k3 = 'OBJECT' AND id <> 0) WHERE rn = 1
), known AS (
  SELECT user_id AS driver, start_shift, end_shift FROM latest
  WHERE user_id IS NOT NULL AND start_shift IS NOT NULL AND end_shift IS NOT NULL AND end_shift > start_shift
), pieces AS (
  SELECT driver, d.day,
         greatest(start_shift, d.day::TIMESTAMP AT TIME ZONE 'UTC') AS s,
         least(end_shift, (d.day + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC') AS e
  FROM known, LATERAL (SELECT unnest(generate_series(
      CAST(start_shift AT TIME ZONE 'UTC' AS DATE),
      CAST((end_shift - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC' AS DATE), INTERVAL 1 DAY))::DATE AS day) d
), marked AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY driver, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR s > max(e) OVER (PARTITION BY driver, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              THEN 1 ELSE 0 END AS new_island
  FROM pieces
), islands AS (
  SELECT *, sum(new_island) OVER (PARTITION BY driver, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM marked
), merged AS (SELECT driver, day, island, min(s) AS s, max(e) AS e FROM islands GROUP BY 1, 2, 3)
SELECT driver AS key, day, sum(epoch_us(e) - epoch_us(s)) / 3600000000.0 AS hours FROM merged GROUP BY 1, 2
