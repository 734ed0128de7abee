-- Addresses without a meter that report a counter above 2 kWh, with reading counts.
SELECT r.gateway_id, r.unit_id, COALESCE(g.host || ':' || CAST(g.port AS VARCHAR), 'gateway_id=' || CAST(r.gateway_id AS VARCHAR)) AS gateway,
  count(*) AS readings
FROM meter_readings r LEFT JOIN gateways g ON g.id = r.gateway_id
WHERE r.ts_utc >= TIMESTAMP '2025-09-01' AND r.ts_utc < TIMESTAMP '2026-05-01'
  AND r.gateway_id IS NOT NULL AND r.unit_id IS NOT NULL AND r.kwh_import > 2 AND NOT isnan(r.kwh_import)
  AND NOT EXISTS (SELECT 1 FROM meters m WHERE m.gateway_id = r.gateway_id AND m.unit_id = r.unit_id)
GROUP BY 1, 2, 3
