-- Meters whose good readings in the period add up to at least 0.5 kWh.
WITH r AS (
  SELECT r.ingest_seq, r.meter_id, r.ts_utc, CAST(r.kwh_import AS DECIMAL(18,2)) AS kwh
  FROM meter_readings r
  WHERE r.ok AND r.meter_id IS NOT NULL AND r.ts_utc >= TIMESTAMP '2025-09-01' AND r.ts_utc < TIMESTAMP '2026-05-01'
    AND r.kwh_import IS NOT NULL AND NOT isnan(r.kwh_import)
), l AS (
  SELECT *, lag(kwh) OVER (PARTITION BY meter_id ORDER BY ts_utc, ingest_seq) AS prev FROM r
), e AS (
  SELECT l.meter_id, CASE WHEN kwh - prev >= 0 THEN (kwh - prev) * COALESCE(CAST(m.multiplier AS DECIMAL(10,4)), 1) END AS energy
  FROM l LEFT JOIN meters m ON m.id = l.meter_id WHERE prev IS NOT NULL
)
SELECT meter_id, CAST(sum(energy) AS DECIMAL(24,4)) AS usage_kwh FROM e GROUP BY 1 HAVING sum(energy) >= 0.5
