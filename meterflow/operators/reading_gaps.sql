-- Runs of 15-minute slots without a good reading per registered meter over the range.
WITH slots AS (SELECT s FROM range(0, (SELECT CAST(date_diff('minute', TIMESTAMP '2025-09-01', TIMESTAMP '2026-05-01') / 15 AS BIGINT))) t(s)),
cov AS (
  SELECT DISTINCT meter_id, CAST(floor(date_diff('second', TIMESTAMP '2025-09-01', ts_utc) / 900) AS BIGINT) AS s
  FROM meter_readings WHERE ok AND meter_id IS NOT NULL AND ts_utc >= TIMESTAMP '2025-09-01' AND ts_utc < TIMESTAMP '2026-05-01'
), grid AS (
  SELECT m.id AS meter_id, slots.s, cov.s IS NOT NULL AS covered
  FROM meters m CROSS JOIN slots LEFT JOIN cov ON cov.meter_id = m.id AND cov.s = slots.s
), runs AS (
  SELECT meter_id, s, covered, s - row_number() OVER (PARTITION BY meter_id, covered ORDER BY s) AS grp FROM grid
)
SELECT meter_id, TIMESTAMP '2025-09-01' + min(s) * INTERVAL 15 MINUTE AS gap_start,
  TIMESTAMP '2025-09-01' + (max(s) + 1) * INTERVAL 15 MINUTE AS gap_end, count(*) AS slots
FROM runs WHERE NOT covered GROUP BY meter_id, grp
