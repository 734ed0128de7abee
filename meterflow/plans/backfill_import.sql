-- Backfill exports against the store: known gateways only, port 502 when blank, first row per key wins.
WITH raw AS (
WITH f AS (SELECT * FROM landed_files WHERE lower(file_name) LIKE '%.csv' AND file_name LIKE '%backfill/%'),
h AS (SELECT file_name, list_transform(string_split(any_value(line), ','), lambda x: trim(x)) AS hdr FROM f WHERE line_no = 1 GROUP BY 1),
o AS (SELECT file_name, CAST(dense_rank() OVER (ORDER BY file_name) AS INTEGER) AS file_order FROM (SELECT DISTINCT file_name FROM f)),
d AS (SELECT f.file_name, f.line_no, string_split(f.line, ',') AS flds, h.hdr FROM f LEFT JOIN h USING (file_name) WHERE f.line_no > 1 AND f.line <> '')
SELECT d.file_name, o.file_order, d.line_no,
  flds[list_position(hdr, 'ts_utc')] AS ts_utc, flds[list_position(hdr, 'gateway_host')] AS gateway_host,
  flds[list_position(hdr, 'gateway_port')] AS gateway_port, flds[list_position(hdr, 'unit_id')] AS unit_id,
  flds[list_position(hdr, 'volt_v')] AS volt_v, flds[list_position(hdr, 'current_a')] AS current_a,
  flds[list_position(hdr, 'power_kw')] AS power_kw, flds[list_position(hdr, 'freq_hz')] AS freq_hz,
  flds[list_position(hdr, 'pf')] AS pf, flds[list_position(hdr, 'kwh_import')] AS kwh_import
FROM d JOIN o USING (file_name)
), typed AS (
  SELECT file_name, file_order, line_no,
    CASE WHEN regexp_matches(trim(ts_utc, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:?[0-9]{2})?$') THEN TRY_CAST(regexp_extract(trim(ts_utc, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:?[0-9]{2})?$', 1) || ' ' ||
      regexp_extract(trim(ts_utc, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:?[0-9]{2})?$', 2) AS TIMESTAMP) END AS ts,
    NULLIF(trim(gateway_host, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS host,
    CASE WHEN NULLIF(trim(gateway_port, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') IS NULL THEN 502
         WHEN regexp_matches(trim(gateway_port, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(gateway_port, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS port,
    CASE WHEN regexp_matches(trim(unit_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(unit_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS unit
  FROM raw
), j AS (
  SELECT typed.*, g.id AS gateway_id FROM typed LEFT JOIN gateways g ON g.host = typed.host AND g.port = typed.port
), acc AS (
  SELECT *, row_number() OVER (PARTITION BY ts, gateway_id, unit ORDER BY file_order, line_no) AS rn FROM j
  WHERE ts IS NOT NULL AND host IS NOT NULL AND unit IS NOT NULL AND unit <> 0 AND gateway_id IS NOT NULL
), o AS (
  SELECT file_name, CASE WHEN rn = 1 AND NOT EXISTS (SELECT 1 FROM meter_readings r WHERE r.ts_utc = acc.ts
      AND r.gateway_id = acc.gateway_id AND r.unit_id = acc.unit) THEN 'inserted' ELSE 'duplicate' END AS outcome FROM acc
  UNION ALL
  SELECT file_name, 'skipped' FROM j
  WHERE NOT (ts IS NOT NULL AND host IS NOT NULL AND unit IS NOT NULL AND unit <> 0 AND gateway_id IS NOT NULL)
)
SELECT file_name, count(*) AS rows_seen, count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
  count(*) FILTER (WHERE outcome = 'duplicate') AS duplicates, count(*) FILTER (WHERE outcome = 'skipped') AS skipped
FROM o GROUP BY file_name
