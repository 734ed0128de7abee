-- Local Madrid time, local date and time-of-use period of every stored reading.
WITH r AS (
  SELECT ingest_seq, (ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Madrid' AS local_ts FROM meter_readings
), y AS (
  SELECT *, CAST(local_ts AS DATE) AS local_date, year(local_ts) AS yr FROM r
), e AS (
  SELECT *, yr % 19 AS a, yr // 100 AS b, yr % 100 AS c FROM y
), e2 AS (
  SELECT *, b // 4 AS d, b % 4 AS ee, (b + 8) // 25 AS f, c // 4 AS i, c % 4 AS k FROM e
), e3 AS (
  SELECT *, (19 * a + b - d - ((b - f + 1) // 3) + 15) % 30 AS h FROM e2
), e4 AS (
  SELECT *, (32 + 2 * ee + 2 * i - h - k) % 7 AS l FROM e3
), e5 AS (
  SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM e4
), e6 AS (
  SELECT *, make_date(yr, CAST((h + l - 7 * m + 114) // 31 AS INTEGER), CAST((h + l - 7 * m + 114) % 31 + 1 AS INTEGER)) - INTERVAL 2 DAY AS good_friday FROM e5
)
SELECT ingest_seq, local_ts, local_date,
  CASE
    WHEN dayofweek(local_ts) IN (0, 6) THEN 'P6'
    WHEN (month(local_ts), day(local_ts)) IN ((1, 1), (1, 6), (5, 1), (8, 15), (10, 12), (11, 1), (12, 6), (12, 8), (12, 25)) THEN 'P6'
    WHEN local_date = CAST(good_friday AS DATE) THEN 'P6'
    WHEN hour(local_ts) < 8 THEN 'P6'
    WHEN hour(local_ts) IN (10, 11, 12, 13, 18, 19, 20, 21) THEN
      CASE WHEN month(local_ts) IN (1, 2, 7, 12) THEN 'P1' WHEN month(local_ts) IN (3, 11) THEN 'P2'
           WHEN month(local_ts) IN (6, 8, 9) THEN 'P3' ELSE 'P4' END
    ELSE
      CASE WHEN month(local_ts) IN (1, 2, 7, 12) THEN 'P2' WHEN month(local_ts) IN (3, 11) THEN 'P3'
           WHEN month(local_ts) IN (6, 8, 9) THEN 'P4' ELSE 'P5' END
  END AS period
FROM e6
