-- As-of counters per billable meter and month: last before, baseline and last in month.
WITH bm AS (SELECT id AS meter_id FROM meters WHERE is_active),
cycles AS (
  SELECT bm.meter_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
    (CAST(d AS TIMESTAMP) AT TIME ZONE 'Europe/Madrid') AT TIME ZONE 'UTC' AS s,
    ((CAST(d AS TIMESTAMP) + INTERVAL 1 MONTH) AT TIME ZONE 'Europe/Madrid') AT TIME ZONE 'UTC' AS e
  FROM bm, range(DATE '2025-09-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(d)
), r AS (
  SELECT meter_id, ts_utc, ingest_seq, CAST(kwh_import AS DECIMAL(18,2)) AS kwh FROM meter_readings
  WHERE meter_id IS NOT NULL AND kwh_import IS NOT NULL AND NOT isnan(kwh_import)
)
SELECT c.meter_id, c.year, c.month,
  CAST((SELECT arg_max(kwh, (ts_utc, ingest_seq)) FROM r WHERE r.meter_id = c.meter_id AND r.ts_utc < c.s) AS DECIMAL(18,3)) AS previous_end_kwh,
  CAST(COALESCE((SELECT arg_max(kwh, (ts_utc, ingest_seq)) FROM r WHERE r.meter_id = c.meter_id AND r.ts_utc < c.s),
    (SELECT arg_min(kwh, (ts_utc, ingest_seq)) FROM r WHERE r.meter_id = c.meter_id AND r.ts_utc >= c.s AND r.ts_utc < c.e)) AS DECIMAL(18,3)) AS baseline_kwh,
  CAST((SELECT arg_max(kwh, (ts_utc, ingest_seq)) FROM r WHERE r.meter_id = c.meter_id AND r.ts_utc >= c.s AND r.ts_utc < c.e) AS DECIMAL(18,3)) AS end_kwh
FROM cycles c
