-- Sweeps, readings, failed readings and answering units per gateway and UTC day.
SELECT r.gateway_id, CAST(r.ts_utc AS DATE) AS day, g.host || ':' || CAST(g.port AS VARCHAR) AS gateway,
  count(DISTINCT r.ts_utc) AS sweeps, count(*) AS readings, count(*) FILTER (WHERE r.ok = false) AS failed,
  count(DISTINCT r.unit_id) FILTER (WHERE r.ok = true) AS answering_units
FROM meter_readings r LEFT JOIN gateways g ON g.id = r.gateway_id
WHERE r.gateway_id IS NOT NULL GROUP BY 1, 2, 3
