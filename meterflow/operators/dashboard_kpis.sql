-- One-row dashboard headline for the range.
WITH he AS (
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
), sl AS (
WITH r AS (
  SELECT r.* FROM meter_readings r
  WHERE r.ts_utc >= TIMESTAMP '2025-09-01' AND r.ts_utc < TIMESTAMP '2026-05-01'
    AND r.unit_id IS NOT NULL AND r.power_kw IS NOT NULL AND NOT isnan(r.power_kw)
    AND EXISTS (SELECT 1 FROM meters m WHERE m.gateway_id = r.gateway_id AND m.unit_id = r.unit_id)
)
SELECT time_bucket(INTERVAL 15 MINUTE, ts_utc) AS bucket_start,
  CAST(sum(CAST(power_kw AS DECIMAL(18,3))) AS DECIMAL(20,3)) AS load_kw,
  count(DISTINCT CASE WHEN CAST(power_kw AS DECIMAL(18,3)) > 0.5 THEN (gateway_id, unit_id) END) AS active_meters
FROM r GROUP BY 1
), um AS (
SELECT r.gateway_id, r.unit_id, COALESCE(g.host || ':' || CAST(g.port AS VARCHAR), 'gateway_id=' || CAST(r.gateway_id AS VARCHAR)) AS gateway,
  count(*) AS readings
FROM meter_readings r LEFT JOIN gateways g ON g.id = r.gateway_id
WHERE r.ts_utc >= TIMESTAMP '2025-09-01' AND r.ts_utc < TIMESTAMP '2026-05-01'
  AND r.gateway_id IS NOT NULL AND r.unit_id IS NOT NULL AND r.kwh_import > 2 AND NOT isnan(r.kwh_import)
  AND NOT EXISTS (SELECT 1 FROM meters m WHERE m.gateway_id = r.gateway_id AND m.unit_id = r.unit_id)
GROUP BY 1, 2, 3
)
SELECT CAST(round(COALESCE((SELECT sum(kwh) FROM he), 0), 3) AS DECIMAL(20,3)) AS total_kwh,
  CAST(round(COALESCE((SELECT max(load_kw) FROM sl), 0), 3) AS DECIMAL(20,3)) AS max_kw,
  COALESCE((SELECT max(active_meters) FROM sl), 0) AS max_active_meters,
  (SELECT count(*) FROM gateways) AS gateways,
  (SELECT count(*) FROM (SELECT DISTINCT gateway_id, unit_id FROM meters WHERE gateway_id IS NOT NULL AND unit_id IS NOT NULL)) AS meters,
  (SELECT count(*) FROM um) AS unmapped_meters
