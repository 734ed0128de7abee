-- Dashboard energy per slot and UTC hour: end of the earliest minute to end of the latest,
-- minutes 0 and 1 dropped, per address mapped to its highest-id meter.
WITH am AS (
  SELECT gateway_id, unit_id, arg_max(id, id) AS mid, arg_max(slot_code, id) AS slot_code,
    arg_max(multiplier, id) AS multiplier, count(*) AS n
  FROM meters WHERE gateway_id IS NOT NULL AND unit_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT r.gateway_id, r.unit_id, r.ts_utc, r.ingest_seq, CAST(r.kwh_import AS DECIMAL(18,2)) AS kwh,
    date_trunc('minute', r.ts_utc) AS minute, date_trunc('hour', r.ts_utc) AS hour_start
  FROM meter_readings r
  WHERE r.ts_utc >= TIMESTAMP '2025-09-01' AND r.ts_utc < TIMESTAMP '2026-05-01' AND r.unit_id IS NOT NULL
    AND r.gateway_id IS NOT NULL AND r.kwh_import IS NOT NULL AND NOT isnan(r.kwh_import) AND minute(r.ts_utc) NOT IN (0, 1)
), m AS (
  SELECT gateway_id, unit_id, hour_start, minute, arg_max(kwh, (ts_utc, ingest_seq)) AS c FROM r GROUP BY 1, 2, 3, 4
), h AS (
  SELECT gateway_id, unit_id, hour_start, arg_min(c, minute) AS first_c, arg_max(c, minute) AS last_c FROM m GROUP BY 1, 2, 3
)
SELECT h.hour_start,
  CASE WHEN am.slot_code IS NOT NULL AND am.slot_code <> '' THEN am.slot_code
       ELSE 'G' || CAST(h.gateway_id AS VARCHAR) || '-U' || CAST(h.unit_id AS VARCHAR) END AS slot,
  CAST(sum((last_c - first_c) * COALESCE(CAST(am.multiplier AS DECIMAL(10,4)), 1)) AS DECIMAL(24,4)) AS kwh
FROM h JOIN am ON am.gateway_id = h.gateway_id AND am.unit_id = h.unit_id
WHERE last_c >= first_c
GROUP BY 1, 2
