-- The 200 newest ledger runs with their failure lists parsed (bad JSON gives an empty list).
SELECT id, run_start_utc, run_end_utc, exit_code, source, csv_file, log_file,
  CASE WHEN gateway_failures_json IS NOT NULL AND json_valid(gateway_failures_json) AND json_type(gateway_failures_json) = 'ARRAY'
    THEN list_transform(CAST(json_extract(gateway_failures_json, '$[*]') AS JSON[]),
      lambda x: struct_pack(gateway := json_extract_string(x, '$.gateway'), unit := TRY_CAST(json_extract_string(x, '$.unit') AS INTEGER),
                       error := json_extract_string(x, '$.error')))
    ELSE [] END AS gateway_failures,
  readings_count, inserted_count, duplicate_count
FROM collector_runs ORDER BY run_start_utc DESC NULLS LAST, id DESC LIMIT 200
