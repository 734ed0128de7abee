-- Hourly energy per parking slot (billing deltas of its meters) and the peak 15-minute summed power.
WITH sm AS (
  SELECT id AS meter_id, trim(parking_slot) AS parking_slot, COALESCE(CAST(multiplier AS DECIMAL(10,4)), 1) AS mult
  FROM meters WHERE parking_slot IS NOT NULL AND trim(parking_slot) <> ''
), r AS (
  SELECT r.*, sm.parking_slot, sm.mult FROM meter_readings r JOIN sm ON sm.meter_id = r.meter_id
), c AS (
  SELECT meter_id, ts_utc, ingest_seq, CAST(kwh_import AS DECIMAL(18,2)) AS kwh FROM meter_readings
  WHERE meter_id IS NOT NULL AND kwh_import IS NOT NULL AND NOT isnan(kwh_import)
), d AS (
  SELECT c.meter_id, c.ts_utc, kwh - lag(kwh) OVER (PARTITION BY c.meter_id ORDER BY ts_utc, ingest_seq) AS delta FROM c
), e AS (
  SELECT sm.parking_slot, date_trunc('hour', d.ts_utc) AS hour_start, sum(CASE WHEN delta >= 0 THEN delta * sm.mult END) AS kwh
  FROM d JOIN sm ON sm.meter_id = d.meter_id WHERE delta IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT parking_slot, date_trunc('hour', b) AS hour_start, max(kw) AS peak_kw FROM (
    SELECT parking_slot, time_bucket(INTERVAL 15 MINUTE, ts_utc) AS b, sum(CAST(power_kw AS DECIMAL(18,3)) * mult) AS kw
    FROM r WHERE power_kw IS NOT NULL AND NOT isnan(power_kw) GROUP BY 1, 2) GROUP BY 1, 2
), h AS (SELECT DISTINCT parking_slot, date_trunc('hour', ts_utc) AS hour_start FROM r)
SELECT h.parking_slot, h.hour_start, CAST(COALESCE(e.kwh, 0) AS DECIMAL(24,4)) AS kwh, CAST(p.peak_kw AS DECIMAL(20,4)) AS peak_kw
FROM h LEFT JOIN e USING (parking_slot, hour_start) LEFT JOIN p USING (parking_slot, hour_start)
