-- Meters, readings and good readings per gateway, zero included.
SELECT g.id AS gateway_id, g.label, g.host, g.port,
  (SELECT count(*) FROM meters m WHERE m.gateway_id = g.id) AS meters,
  (SELECT count(*) FROM meter_readings r WHERE r.gateway_id = g.id) AS readings,
  (SELECT count(*) FROM meter_readings r WHERE r.gateway_id = g.id AND r.ok) AS ok_readings
FROM gateways g
