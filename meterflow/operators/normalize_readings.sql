-- Typed day-file rows under the csv profile.
WITH raw AS (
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
), typed AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_matches(trim(timestamp_utc, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:?[0-9]{2})?$') THEN TRY_CAST(regexp_extract(trim(timestamp_utc, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:?[0-9]{2})?$', 1) || ' ' ||
      regexp_extract(trim(timestamp_utc, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:?[0-9]{2})?$', 2) AS TIMESTAMP) END AS ts_utc,
    CASE WHEN regexp_matches(trim(gateway, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[^:]*:[+-]?[0-9]+$') AND split_part(trim(gateway, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), ':', 1) <> '' AND TRY_CAST(split_part(trim(gateway, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), ':', 2) AS INTEGER) IS NOT NULL
      THEN split_part(trim(gateway, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), ':', 1) END AS host,
    CASE WHEN regexp_matches(trim(gateway, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[^:]*:[+-]?[0-9]+$') AND split_part(trim(gateway, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), ':', 1) <> '' THEN TRY_CAST(split_part(trim(gateway, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), ':', 2) AS INTEGER) END AS port,
    CASE WHEN regexp_matches(trim(unit, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(unit, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS unit,
    COALESCE(NULLIF(trim(device_uid, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), ''), NULLIF(trim(serial, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '')) AS serial,
    CASE WHEN regexp_matches(trim(volt_v, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(trim(volt_v, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(volt_v, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(volt_v, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS volt_v, CASE WHEN regexp_matches(trim(current_a, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(trim(current_a, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(current_a, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(current_a, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS current_a, CASE WHEN regexp_matches(trim(power_kw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(trim(power_kw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(power_kw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(power_kw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS power_kw, CASE WHEN regexp_matches(trim(freq_hz, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(trim(freq_hz, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(freq_hz, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(freq_hz, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS freq_hz, CASE WHEN regexp_matches(trim(pf, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(trim(pf, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(pf, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(pf, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS pf, CASE WHEN regexp_matches(trim(kwh_import, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(trim(kwh_import, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) AND NOT isinf(TRY_CAST(trim(kwh_import, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) THEN TRY_CAST(trim(kwh_import, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS kwh_import,
    NOT COALESCE(lower(trim(ok, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('false', '0', 'no'), false) AS ok,
    NULLIF(trim(error, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS error
  FROM raw
)
SELECT * FROM typed
