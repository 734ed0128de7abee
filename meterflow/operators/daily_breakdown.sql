-- Every local day of every billing cycle with its six rounded period cells and their sum.
WITH bm AS (
  SELECT id AS meter_id, COALESCE(CAST(multiplier AS DECIMAL(10,4)), 1) AS mult FROM meters WHERE is_active
), r AS (
  SELECT r.ingest_seq, r.meter_id, r.ts_utc, CAST(r.kwh_import AS DECIMAL(18,2)) AS kwh, bm.mult,
    (r.ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Madrid' AS local_ts
  FROM meter_readings r JOIN bm ON bm.meter_id = r.meter_id
  WHERE r.kwh_import IS NOT NULL AND NOT isnan(r.kwh_import)
), h AS (
  SELECT meter_id, min(ts_utc) AS t0, arg_min(kwh, (ts_utc, ingest_seq)) AS c0 FROM r GROUP BY meter_id
), l AS (
  SELECT r.*, h.t0, h.c0,
    lag(kwh) OVER (PARTITION BY r.meter_id ORDER BY ts_utc, ingest_seq) AS prev_kwh,
    lag(ts_utc) OVER (PARTITION BY r.meter_id ORDER BY ts_utc, ingest_seq) AS prev_ts
  FROM r JOIN h USING (meter_id)
), s AS (
  SELECT meter_id, local_ts, mult, kwh - CASE WHEN prev_ts = t0 THEN c0 ELSE prev_kwh END AS step
  FROM l WHERE prev_ts IS NOT NULL AND ts_utc <> t0
), p AS (
  SELECT s.meter_id, CAST(year(local_ts) AS INTEGER) AS year, CAST(month(local_ts) AS INTEGER) AS month, CAST(local_ts AS DATE) AS day, ap.period, step * mult AS e
  FROM s JOIN (
    SELECT local_ts AS lt, period FROM (
      SELECT DISTINCT local_ts FROM s) x
    CROSS JOIN LATERAL (SELECT
      CASE
        WHEN dayofweek(x.local_ts) IN (0, 6) THEN 'P6'
        WHEN (month(x.local_ts), day(x.local_ts)) IN ((1, 1), (1, 6), (5, 1), (8, 15), (10, 12), (11, 1), (12, 6), (12, 8), (12, 25)) THEN 'P6'
        WHEN CAST(x.local_ts AS DATE) IN (DATE '2025-04-18', DATE '2026-04-03', DATE '2027-03-26') THEN 'P6'
        WHEN hour(x.local_ts) < 8 THEN 'P6'
        WHEN hour(x.local_ts) IN (10, 11, 12, 13, 18, 19, 20, 21) THEN
          CASE WHEN month(x.local_ts) IN (1, 2, 7, 12) THEN 'P1' WHEN month(x.local_ts) IN (3, 11) THEN 'P2'
               WHEN month(x.local_ts) IN (6, 8, 9) THEN 'P3' ELSE 'P4' END
        ELSE
          CASE WHEN month(x.local_ts) IN (1, 2, 7, 12) THEN 'P2' WHEN month(x.local_ts) IN (3, 11) THEN 'P3'
               WHEN month(x.local_ts) IN (6, 8, 9) THEN 'P4' ELSE 'P5' END
      END AS period) ap
  ) ap ON ap.lt = s.local_ts
  WHERE step >= 0
), days AS (
  SELECT bm.meter_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(d AS DATE) AS day
  FROM bm, range(DATE '2025-09-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)
), c AS (
  SELECT d.meter_id, d.year, d.month, d.day,
    CAST(round(COALESCE(sum(CASE WHEN period = 'P1' THEN e END), 0), 3) AS DECIMAL(20,3)) AS p1_kwh,
    CAST(round(COALESCE(sum(CASE WHEN period = 'P2' THEN e END), 0), 3) AS DECIMAL(20,3)) AS p2_kwh,
    CAST(round(COALESCE(sum(CASE WHEN period = 'P3' THEN e END), 0), 3) AS DECIMAL(20,3)) AS p3_kwh,
    CAST(round(COALESCE(sum(CASE WHEN period = 'P4' THEN e END), 0), 3) AS DECIMAL(20,3)) AS p4_kwh,
    CAST(round(COALESCE(sum(CASE WHEN period = 'P5' THEN e END), 0), 3) AS DECIMAL(20,3)) AS p5_kwh,
    CAST(round(COALESCE(sum(CASE WHEN period = 'P6' THEN e END), 0), 3) AS DECIMAL(20,3)) AS p6_kwh
  FROM days d LEFT JOIN p ON p.meter_id = d.meter_id AND p.day = d.day
  GROUP BY 1, 2, 3, 4
)
SELECT *, CAST(p1_kwh + p2_kwh + p3_kwh + p4_kwh + p5_kwh + p6_kwh AS DECIMAL(20,3)) AS total_kwh FROM c
