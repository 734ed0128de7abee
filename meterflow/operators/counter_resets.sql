-- Readings whose counter is below the previous counter of the same stamped meter.
WITH r AS (
  SELECT ingest_seq, meter_id, ts_utc, CAST(kwh_import AS DECIMAL(18,2)) AS kwh
  FROM meter_readings WHERE meter_id IS NOT NULL AND kwh_import IS NOT NULL AND NOT isnan(kwh_import)
), l AS (
  SELECT *, lag(kwh) OVER (PARTITION BY meter_id ORDER BY ts_utc, ingest_seq) AS previous_kwh FROM r
)
SELECT ingest_seq, meter_id, ts_utc, previous_kwh, kwh FROM l WHERE kwh < previous_kwh
