-- Lowest meter now at each reading's address next to the meter stamped at ingest.
WITH low AS (SELECT gateway_id, unit_id, min(id) AS address_meter_id FROM meters GROUP BY 1, 2)
SELECT r.ingest_seq, l.address_meter_id, r.meter_id AS stamped_meter_id,
  COALESCE(l.address_meter_id <> r.meter_id, false) AS moved
FROM meter_readings r LEFT JOIN low l ON l.gateway_id = r.gateway_id AND l.unit_id = r.unit_id
