-- Failure list per valid run body: readings with JSON false ok, a gateway string and a non-zero unit.
WITH b AS (
  SELECT payload_id, body FROM run_payloads
  WHERE endpoint = '/api/ingest/run' AND json_valid(body) AND json_type(body) = 'OBJECT'
), items AS (
  SELECT payload_id, unnest(CASE WHEN json_type(body, '$.readings') = 'ARRAY' THEN CAST(json_extract(body, '$.readings[*]') AS JSON[]) ELSE [] END) AS e
  FROM b
), f AS (
  SELECT payload_id, json_extract_string(e, '$.gateway') AS gateway, TRY_CAST(json_extract_string(e, '$.unit') AS INTEGER) AS unit,
    json_extract_string(e, '$.error') AS error
  FROM items
  WHERE json_type(e, '$.ok') = 'BOOLEAN' AND json_extract_string(e, '$.ok') = 'false'
    AND json_type(e, '$.gateway') = 'VARCHAR' AND json_extract_string(e, '$.gateway') <> ''
    AND json_extract(e, '$.unit') IS NOT NULL AND json_type(e, '$.unit') <> 'NULL'
    AND COALESCE(TRY_CAST(json_extract_string(e, '$.unit') AS DOUBLE), 1) <> 0
)
SELECT b.payload_id, COALESCE(list(struct_pack(gateway := f.gateway, unit := f.unit, error := f.error)
    ORDER BY f.gateway, f.unit, f.error) FILTER (WHERE f.payload_id IS NOT NULL), []) AS failures,
  CAST(count(f.payload_id) AS INTEGER) AS failure_count
FROM b LEFT JOIN f ON f.payload_id = b.payload_id GROUP BY b.payload_id
