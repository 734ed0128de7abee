-- Non-blank probe log lines with their run: replies take the marker before, probe output the marker after.
WITH l AS (
  SELECT file_name, line_no, line,
    CASE WHEN regexp_matches(line, '^=== RUN (.*) ===$') THEN regexp_extract(line, '^=== RUN (.*) ===$', 1) END AS m,
    CASE WHEN regexp_matches(line, '^=== RUN (.*) ===$') THEN 'marker' WHEN starts_with(line, '[ingest]') THEN 'ingest'
         WHEN starts_with(line, '[finalize]') THEN 'finalize' WHEN starts_with(line, '[collector]') THEN 'collector' ELSE 'probe' END AS kind
  FROM landed_files WHERE file_name LIKE '%logs/%' AND file_name LIKE '%.log' AND trim(regexp_replace(line, '\s', ' ', 'g')) <> ''
), f AS (
  SELECT *, last_value(m IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS before,
    first_value(m IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS after
  FROM l
)
SELECT file_name, line_no, CASE WHEN kind = 'marker' THEN m WHEN kind = 'probe' THEN after ELSE before END AS run_start, kind, line FROM f
