-- Display label per series key: slot code or G<gateway>-U<unit>, repeats numbered by first appearance.
WITH sel AS (
SELECT r.ingest_seq, r.ts_utc, r.gateway_id, r.unit_id, r.meter_id, m.id AS address_meter_id, m.slot_code, m.multiplier, r.kwh_import
FROM meter_readings r LEFT JOIN meters m ON m.gateway_id = r.gateway_id AND m.unit_id = r.unit_id
WHERE r.ts_utc >= TIMESTAMP '2025-09-01' AND r.ts_utc <= TIMESTAMP '2026-05-01'
  AND (m.id IS NULL OR ((m.status IS NULL OR m.status = 'Activo') AND COALESCE(m.is_active, true)))
), k AS (
  SELECT COALESCE(meter_id, 0) AS meter_id, gateway_id, unit_id,
    arg_min_null(slot_code, (ts_utc, ingest_seq, COALESCE(address_meter_id, -1))) AS slot,
    min((ts_utc, ingest_seq, COALESCE(address_meter_id, -1))) AS first_row
  FROM sel GROUP BY 1, 2, 3
), b AS (
  SELECT *, CASE WHEN slot IS NOT NULL AND slot <> '' THEN slot
    ELSE 'G' || COALESCE(CAST(gateway_id AS VARCHAR), 'None') || '-U' || COALESCE(CAST(unit_id AS VARCHAR), 'None') END AS base FROM k
), lab AS (
  SELECT meter_id, gateway_id, unit_id,
    CASE WHEN n = 1 THEN base ELSE base || ' (' || CAST(n AS VARCHAR) || ')' END AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY base ORDER BY gateway_id NULLS FIRST, unit_id NULLS FIRST, first_row) AS n FROM b)
)
SELECT meter_id, gateway_id, unit_id, label FROM lab
