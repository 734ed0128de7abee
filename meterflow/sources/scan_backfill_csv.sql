-- Raw fields of the backfill exports bound by header name, with each file's place in name order.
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
