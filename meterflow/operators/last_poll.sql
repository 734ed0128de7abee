-- Latest ledger run per source (greatest start text, then larger id; a missing start never wins).
SELECT source,
  arg_max_null(run_start_utc, (run_start_utc IS NOT NULL, COALESCE(run_start_utc, ''), id)) AS last_poll_utc,
  arg_max_null(inserted_count, (run_start_utc IS NOT NULL, COALESCE(run_start_utc, ''), id)) AS inserted
FROM collector_runs WHERE source IS NOT NULL GROUP BY 1
