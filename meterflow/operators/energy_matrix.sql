-- Dense grid of observed day buckets times labels with any cell, zero-filled, 3 decimals.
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
), w AS (
  SELECT s.ts_utc, lab.label, CAST(s.kwh_import AS DECIMAL(18,2)) AS kwh, COALESCE(CAST(s.multiplier AS DECIMAL(10,4)), 1) AS mult,
    lag(CAST(s.kwh_import AS DECIMAL(18,2))) OVER (
      PARTITION BY COALESCE(s.meter_id, 0), s.gateway_id, s.unit_id ORDER BY s.ts_utc, s.ingest_seq, s.address_meter_id NULLS FIRST) AS prev
  FROM sel s JOIN lab ON lab.meter_id = COALESCE(s.meter_id, 0) AND lab.gateway_id IS NOT DISTINCT FROM s.gateway_id
    AND lab.unit_id IS NOT DISTINCT FROM s.unit_id
), d AS (
  SELECT ts_utc, label, (kwh - prev) * mult AS kwh FROM w WHERE kwh IS NOT NULL AND prev IS NOT NULL AND kwh >= prev
), c AS (
  SELECT CAST(CAST(ts_utc AS DATE) AS TIMESTAMP) AS bucket_start, label, sum(kwh) AS kwh FROM d GROUP BY 1, 2
)
SELECT bk.bucket_start, lb.label, CAST(round(COALESCE(c.kwh, 0), 3) AS DECIMAL(20,3)) AS kwh
FROM (SELECT DISTINCT bucket_start FROM c) bk CROSS JOIN (SELECT DISTINCT label FROM c) lb
LEFT JOIN c ON c.bucket_start = bk.bucket_start AND c.label = lb.label
