-- Readings of 2025-12-08 and 2026-03-29 (UTC) in time order, 1,000 per page.
WITH r AS (
  SELECT ingest_seq, ts_utc, gateway_id, unit_id, kwh_import, ok,
    row_number() OVER (ORDER BY ts_utc, ingest_seq) AS position
  FROM meter_readings WHERE CAST(ts_utc AS DATE) IN (DATE '2025-12-08', DATE '2026-03-29')
)
SELECT ingest_seq, CAST((position - 1) // 1000 + 1 AS INTEGER) AS page, position, ts_utc, gateway_id, unit_id, kwh_import, ok FROM r
