-- Summed power of mapped meters and count of addresses over 0.5 kW per 15-minute bucket.
WITH r AS (
  SELECT r.* FROM meter_readings r
  WHERE r.ts_utc >= TIMESTAMP '2025-09-01' AND r.ts_utc < TIMESTAMP '2026-05-01'
    AND r.unit_id IS NOT NULL AND r.power_kw IS NOT NULL AND NOT isnan(r.power_kw)
    AND EXISTS (SELECT 1 FROM meters m WHERE m.gateway_id = r.gateway_id AND m.unit_id = r.unit_id)
)
SELECT time_bucket(INTERVAL 15 MINUTE, ts_utc) AS bucket_start,
  CAST(sum(CAST(power_kw AS DECIMAL(18,3))) AS DECIMAL(20,3)) AS load_kw,
  count(DISTINCT CASE WHEN CAST(power_kw AS DECIMAL(18,3)) > 0.5 THEN (gateway_id, unit_id) END) AS active_meters
FROM r GROUP BY 1
