-- Readings in the closed range with every eligible meter now at their address, or once when none is there.
SELECT r.ingest_seq, r.ts_utc, r.gateway_id, r.unit_id, r.meter_id, m.id AS address_meter_id, m.slot_code, m.multiplier, r.kwh_import
FROM meter_readings r LEFT JOIN meters m ON m.gateway_id = r.gateway_id AND m.unit_id = r.unit_id
WHERE r.ts_utc >= TIMESTAMP '2025-09-01' AND r.ts_utc <= TIMESTAMP '2026-05-01'
  AND (m.id IS NULL OR ((m.status IS NULL OR m.status = 'Activo') AND COALESCE(m.is_active, true)))
