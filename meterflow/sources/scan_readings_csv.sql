-- Raw fields of the readings day files, bound by each file's header, ragged lines by their field count.
WITH f AS (SELECT * FROM landed_files WHERE file_name LIKE '%.csv' AND starts_with(regexp_extract(file_name, '[^/]*$'), 'readings_')),
h AS (
  SELECT file_name, list_transform(string_split(any_value(line), ','),
    lambda x: CASE trim(x) WHEN 'unit_id' THEN 'unit' WHEN 'pow_kw' THEN 'power_kw' ELSE trim(x) END) AS hdr
  FROM f WHERE line_no = 1 GROUP BY file_name
), d AS (
  SELECT f.file_name, f.line_no, string_split(f.line, ',') AS flds, h.hdr FROM f LEFT JOIN h USING (file_name)
  WHERE f.line_no > 1 AND f.line <> ''
), b AS (
  SELECT *, CASE WHEN len(flds) = len(hdr) THEN hdr
    WHEN len(flds) = 11 THEN ['timestamp_utc','gateway','unit','volt_v','current_a','power_kw','freq_hz','pf','kwh_import','ok','error']
    WHEN len(flds) = 12 THEN ['timestamp_utc','gateway','unit','device_uid','volt_v','current_a','power_kw','freq_hz','pf','kwh_import','ok','error']
    WHEN len(flds) = 13 THEN ['timestamp_utc','gateway','unit','device_uid','serial','volt_v','current_a','power_kw','freq_hz','pf','kwh_import','ok','error']
    END AS names,
    CAST(CASE WHEN len(flds) = len(hdr) OR len(flds) IN (11, 12, 13) THEN len(flds) END AS INTEGER) AS layout
  FROM d
)
SELECT file_name, line_no, layout,
  flds[list_position(names, 'timestamp_utc')] AS timestamp_utc, flds[list_position(names, 'gateway')] AS gateway,
  flds[list_position(names, 'unit')] AS unit, flds[list_position(names, 'device_uid')] AS device_uid,
  flds[list_position(names, 'serial')] AS serial, flds[list_position(names, 'volt_v')] AS volt_v,
  flds[list_position(names, 'current_a')] AS current_a, flds[list_position(names, 'power_kw')] AS power_kw,
  flds[list_position(names, 'freq_hz')] AS freq_hz, flds[list_position(names, 'pf')] AS pf,
  flds[list_position(names, 'kwh_import')] AS kwh_import, flds[list_position(names, 'ok')] AS ok,
  flds[list_position(names, 'error')] AS error
FROM b
