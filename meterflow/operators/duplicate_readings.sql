-- Reading keys stored more than once, the first arrival and whether copies disagree.
SELECT ts_utc, gateway_id, unit_id, count(*) AS copies, min(ingest_seq) AS first_seq, arg_min_null(ok, ingest_seq) AS first_ok,
  (count(DISTINCT (ok, volt_v, current_a, power_kw, freq_hz, pf, kwh_import)) > 1) AS conflicting
FROM meter_readings WHERE gateway_id IS NOT NULL AND unit_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
