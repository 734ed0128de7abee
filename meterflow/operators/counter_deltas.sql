-- Interval energy per reading from the previous counter of the same stamped meter.
WITH r AS (
  SELECT ingest_seq, meter_id, ts_utc, CAST(kwh_import AS DECIMAL(18,2)) AS kwh
  FROM meter_readings WHERE meter_id IS NOT NULL AND kwh_import IS NOT NULL AND NOT isnan(kwh_import)
), l AS (
  SELECT *, lag(kwh) OVER (PARTITION BY meter_id ORDER BY ts_utc, ingest_seq) AS prev FROM r
)
SELECT l.ingest_seq, l.meter_id, l.ts_utc, CAST(kwh - prev AS DECIMAL(18,2)) AS delta_kwh,
  CASE WHEN kwh - prev >= 0 THEN CAST((kwh - prev) * COALESCE(CAST(m.multiplier AS DECIMAL(10,4)), 1) AS DECIMAL(24,4)) END AS energy_kwh
FROM l LEFT JOIN meters m ON m.id = l.meter_id
WHERE prev IS NOT NULL
