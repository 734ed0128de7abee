-- Billable meters times the months September 2025 to April 2026, bounds at local midnight.
WITH months AS (
  SELECT year(d) AS year, month(d) AS month FROM range(DATE '2025-09-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(d)
)
SELECT m.id AS meter_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
  (make_timestamp(year, month, 1, 0, 0, 0) AT TIME ZONE 'Europe/Madrid') AT TIME ZONE 'UTC' AS start_utc,
  ((make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH) AT TIME ZONE 'Europe/Madrid') AT TIME ZONE 'UTC' AS end_utc
FROM meters m, months WHERE m.is_active
