-- Meters with their shown serial and place in the billable list.
SELECT id, gateway_id, unit_id,
  CASE WHEN device_id IS NOT NULL AND device_id <> '' THEN device_id ELSE device_uid END AS serial_shown,
  slot_code, status, is_active,
  CASE WHEN is_active THEN CAST(row_number() OVER (PARTITION BY is_active IS TRUE ORDER BY slot_code ASC NULLS FIRST, id) AS INTEGER) END AS billable_rank
FROM meters
