-- The 200 newest readings joined to every meter now at their address.
SELECT r.ingest_seq, m.id AS address_meter_id, r.ts_utc, r.gateway_id, r.unit_id, r.meter_id,
  CASE WHEN m.device_id IS NOT NULL AND m.device_id <> '' THEN m.device_id ELSE m.device_uid END AS device_shown,
  m.slot_code, m.owner_name, m.parking_slot, m.is_active, r.power_kw, r.kwh_import
FROM meter_readings r LEFT JOIN meters m ON m.gateway_id = r.gateway_id AND m.unit_id = r.unit_id
ORDER BY r.ts_utc DESC, r.ingest_seq DESC, m.id ASC LIMIT 200
