-- Gateways with their registered meter counts.
SELECT g.id, g.label, g.host, g.port, (SELECT count(*) FROM meters m WHERE m.gateway_id = g.id) AS meters FROM gateways g
