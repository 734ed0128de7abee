-- Last 400 lines of each catalogued log, from the landed file or else the newest matching run's text.
WITH files AS (
  SELECT DISTINCT file_name, regexp_extract(file_name, '[^/]*$') AS name FROM landed_files WHERE file_name LIKE '%.log'
), top AS (
  SELECT regexp_extract(log_file, '[^/]*$') AS name FROM (
    SELECT * FROM collector_runs WHERE log_file IS NOT NULL AND trim(log_file) <> ''
    ORDER BY run_start_utc DESC NULLS LAST, id DESC LIMIT 400)
), names AS (
  SELECT name FROM files UNION SELECT name FROM top WHERE name <> ''
), ff AS (SELECT name, min(file_name) AS file_name FROM files GROUP BY name),
from_file AS (
  SELECT n.name, l.line_no AS k, l.line, 'file' AS source
  FROM names n JOIN ff ON ff.name = n.name JOIN landed_files l ON l.file_name = ff.file_name
), newest AS (
  SELECT regexp_extract(log_file, '[^/]*$') AS name, arg_max_null(log_text, (run_start_utc IS NOT NULL, COALESCE(run_start_utc, ''), id)) AS t
  FROM collector_runs WHERE log_file IS NOT NULL AND trim(log_file) <> '' GROUP BY 1
), db AS (
  SELECT n.name, t FROM names n JOIN newest USING (name) WHERE n.name NOT IN (SELECT name FROM ff) AND t IS NOT NULL
), parts AS (
  SELECT name, CASE WHEN t = '' THEN [] WHEN regexp_matches(t, '(\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\x{2028}\x{2029}])$')
      THEN regexp_split_to_array(t, '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\x{2028}\x{2029}]')[1:-2]
      ELSE regexp_split_to_array(t, '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\x{2028}\x{2029}]') END AS ls
  FROM db
), from_db AS (
  SELECT name, generate_subscripts(ls, 1) AS k, unnest(ls) AS line, 'db' AS source FROM parts
), allr AS (SELECT * FROM from_file UNION ALL SELECT * FROM from_db),
tail AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY k DESC) AS from_end FROM allr)
SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY k) AS INTEGER) AS line_index, line, source
FROM tail WHERE from_end <= 400
