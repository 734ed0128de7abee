-- Landed log files by name, then names known only from the 400 newest ledger runs; the last 200 entries.
WITH files AS (
  SELECT file_name, regexp_extract(file_name, '[^/]*$') AS name,
    row_number() OVER (ORDER BY file_name) AS pos
  FROM (SELECT DISTINCT file_name FROM landed_files WHERE file_name LIKE '%.log')
), top AS (
  SELECT regexp_extract(log_file, '[^/]*$') AS name, row_number() OVER (ORDER BY run_start_utc DESC NULLS LAST, id DESC) AS rn
  FROM (SELECT * FROM collector_runs WHERE log_file IS NOT NULL AND trim(log_file) <> ''
        ORDER BY run_start_utc DESC NULLS LAST, id DESC LIMIT 400)
), db AS (
  SELECT name, min(rn) AS rn FROM top WHERE name <> '' AND name NOT IN (SELECT name FROM files) GROUP BY name
), allp AS (
  SELECT pos, name, 'file' AS source FROM files
  UNION ALL
  SELECT (SELECT count(*) FROM files) + row_number() OVER (ORDER BY rn), name, 'db' FROM db
)
SELECT CAST(pos AS INTEGER) AS position, name, source FROM allp WHERE pos > (SELECT max(pos) FROM allp) - 200
