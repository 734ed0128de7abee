-- Meter of each posted run reading: by trimmed serial when one was sent, else by the address.
WITH b AS (
  SELECT payload_id, body FROM run_payloads WHERE endpoint = '/api/ingest/run' AND json_valid(body) AND json_type(body) = 'OBJECT'
), items AS (
  SELECT payload_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS item_index, unnest(arr) AS e
  FROM (SELECT payload_id, CASE WHEN json_type(body, '$.readings') = 'ARRAY' THEN CAST(json_extract(body, '$.readings[*]') AS JSON[]) ELSE [] END AS arr FROM b)
), it AS (
  SELECT payload_id, item_index,
    COALESCE(NULLIF(json_extract_string(e, '$.deviceID'), ''), NULLIF(json_extract_string(e, '$.device_uid'), ''),
             NULLIF(json_extract_string(e, '$.meter_uid'), ''), NULLIF(json_extract_string(e, '$.uid'), '')) AS serial,
    json_extract_string(e, '$.gateway') AS gateway, COALESCE(json_extract_string(e, '$.unit'), json_extract_string(e, '$.unit_id')) AS unit
  FROM items
), idx AS (
  SELECT serial, min(id) AS mid FROM (SELECT device_id AS serial, id FROM meters UNION ALL SELECT device_uid, id FROM meters)
  WHERE serial IS NOT NULL GROUP BY 1
), addr AS (
  SELECT g.host || ':' || CAST(g.port AS VARCHAR) AS gateway, m.unit_id, min(m.id) AS mid
  FROM meters m JOIN gateways g ON g.id = m.gateway_id GROUP BY 1, 2
)
SELECT it.payload_id, it.item_index,
  CASE WHEN it.serial IS NOT NULL THEN idx.mid
       WHEN regexp_matches(trim(it.unit, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?[0-9]+$')
            AND TRY_CAST(trim(it.unit, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) > 0 THEN addr.mid END AS meter_id,
  CASE WHEN it.serial IS NOT NULL THEN 'serial' ELSE 'address' END AS via
FROM it
LEFT JOIN idx ON idx.serial = trim(it.serial, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))
LEFT JOIN addr ON addr.gateway = it.gateway
  AND addr.unit_id = TRY_CAST(trim(it.unit, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER)
