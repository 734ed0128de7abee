-- Every gateway judged by the latest ledger run: exit code 0 (NULL counts as 0) and not listed as failed.
WITH latest AS (
  SELECT run_start_utc, COALESCE(exit_code, 0) AS exit_code, gateway_failures_json AS f FROM collector_runs
  ORDER BY run_start_utc DESC NULLS LAST, id DESC LIMIT 1
), failed AS (
  SELECT DISTINCT json_extract_string(e, '$.gateway') AS gateway
  FROM latest, unnest(CASE WHEN json_valid(f) AND json_type(f) = 'ARRAY' THEN CAST(json_extract(f, '$[*]') AS JSON[]) ELSE [] END) t(e)
)
SELECT g.id AS gateway_id, g.label, g.host || ':' || CAST(g.port AS VARCHAR) AS gateway,
  COALESCE((SELECT exit_code FROM latest), 0) = 0
    AND NOT EXISTS (SELECT 1 FROM failed WHERE failed.gateway = g.host || ':' || CAST(g.port AS VARCHAR)) AS ok,
  (SELECT run_start_utc FROM latest) AS last_run_start_utc
FROM gateways g
