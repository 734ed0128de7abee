-- Money per billable meter and month: each period's exact kWh times its price rounded to cents, plus both fees.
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
  SELECT s.meter_id, CAST(year(local_ts) AS INTEGER) AS year, CAST(month(local_ts) AS INTEGER) AS month, ap.period, step * mult AS e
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
), cycles AS (
  SELECT bm.meter_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM bm, range(DATE '2025-09-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(d)
), e AS (
  SELECT meter_id, year, month,
    sum(CASE WHEN period = 'P1' THEN e END) AS e1, sum(CASE WHEN period = 'P2' THEN e END) AS e2,
    sum(CASE WHEN period = 'P3' THEN e END) AS e3, sum(CASE WHEN period = 'P4' THEN e END) AS e4,
    sum(CASE WHEN period = 'P5' THEN e END) AS e5, sum(CASE WHEN period = 'P6' THEN e END) AS e6
  FROM p GROUP BY 1, 2, 3
), pr AS (
  SELECT year, month, CAST(p1_price AS DECIMAL(12,6)) AS q1, CAST(p2_price AS DECIMAL(12,6)) AS q2,
    CAST(p3_price AS DECIMAL(12,6)) AS q3, CAST(p4_price AS DECIMAL(12,6)) AS q4, CAST(p5_price AS DECIMAL(12,6)) AS q5,
    CAST(p6_price AS DECIMAL(12,6)) AS q6, CAST(capacity_fee AS DECIMAL(12,6)) AS cap, CAST(admin_fee AS DECIMAL(12,6)) AS adm
  FROM tariff_prices
), c AS (
  SELECT c.meter_id, c.year, c.month,
    round(COALESCE(e1, 0) * COALESCE(q1, 0), 2) AS p1_cost, round(COALESCE(e2, 0) * COALESCE(q2, 0), 2) AS p2_cost,
    round(COALESCE(e3, 0) * COALESCE(q3, 0), 2) AS p3_cost, round(COALESCE(e4, 0) * COALESCE(q4, 0), 2) AS p4_cost,
    round(COALESCE(e5, 0) * COALESCE(q5, 0), 2) AS p5_cost, round(COALESCE(e6, 0) * COALESCE(q6, 0), 2) AS p6_cost,
    COALESCE(cap, 0) AS cap, COALESCE(adm, 0) AS adm
  FROM cycles c LEFT JOIN e USING (meter_id, year, month) LEFT JOIN pr USING (year, month)
)
SELECT meter_id, year, month, p1_cost, p2_cost, p3_cost, p4_cost, p5_cost, p6_cost,
  p1_cost + p2_cost + p3_cost + p4_cost + p5_cost + p6_cost AS energy_cost_total,
  round(cap, 2) AS capacity_fee, round(adm, 2) AS admin_fee,
  round(p1_cost + p2_cost + p3_cost + p4_cost + p5_cost + p6_cost + cap + adm, 2) AS invoice_total
FROM c
