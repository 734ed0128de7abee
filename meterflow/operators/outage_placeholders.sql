-- Placeholder failed unit-1 rows per gateway of the source for failed runs with no real readings.
WITH b AS (
  SELECT payload_id, body, json_extract_string(body, '$.source') AS source, json_extract_string(body, '$.run_start_utc') AS rs,
    TRY_CAST(json_extract_string(body, '$.exit_code') AS INTEGER) AS exit_code
  FROM run_payloads WHERE endpoint = '/api/ingest/run' AND json_valid(body) AND json_type(body) = 'OBJECT'
), items AS (
  SELECT payload_id, source, unnest(CASE WHEN json_type(body, '$.readings') = 'ARRAY' THEN CAST(json_extract(body, '$.readings[*]') AS JSON[]) ELSE [] END) AS e
  FROM b
), it AS (
  SELECT payload_id, source, json_extract_string(e, '$.gateway') AS gateway, json_extract_string(e, '$.unit') AS unit,
    json_extract_string(e, '$.error') AS error FROM items
), cand AS (
  SELECT * FROM b WHERE exit_code IS NOT NULL AND exit_code <> 0
    AND NOT EXISTS (SELECT 1 FROM it WHERE it.payload_id = b.payload_id AND COALESCE(it.error, '') <> 'collector_timeout_or_error')
), gw AS (SELECT DISTINCT source, gateway FROM it WHERE gateway IS NOT NULL AND gateway <> '')
SELECT c.payload_id, gw.gateway, c.rs AS timestamp_utc, 1 AS unit, false AS ok, 'collector_timeout_or_error' AS error,
  EXISTS (SELECT 1 FROM it WHERE it.payload_id = c.payload_id AND it.gateway = gw.gateway
          AND it.error = 'collector_timeout_or_error' AND it.unit = '1') AS present
FROM cand c JOIN gw ON gw.source IS NOT DISTINCT FROM c.source
