-- Peak power times multiplier per billable meter, month and period, floored at zero.
WITH bm AS (
  SELECT id AS meter_id, COALESCE(CAST(multiplier AS DECIMAL(10,4)), 1) AS mult FROM meters WHERE is_active
), r AS (
  SELECT r.meter_id, (r.ts_utc AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Madrid' AS lt,
    CAST(r.power_kw AS DECIMAL(18,3)) * bm.mult AS v
  FROM meter_readings r JOIN bm ON bm.meter_id = r.meter_id
  WHERE r.power_kw IS NOT NULL AND NOT isnan(r.power_kw)
), p AS (
  SELECT meter_id, CAST(year(lt) AS INTEGER) AS year, CAST(month(lt) AS INTEGER) AS month, v,
    CASE
      WHEN dayofweek(lt) IN (0, 6) THEN 'P6'
      WHEN (month(lt), day(lt)) IN ((1, 1), (1, 6), (5, 1), (8, 15), (10, 12), (11, 1), (12, 6), (12, 8), (12, 25)) THEN 'P6'
      WHEN CAST(lt AS DATE) IN (DATE '2025-04-18', DATE '2026-04-03') THEN 'P6'
      WHEN hour(lt) < 8 THEN 'P6'
      WHEN hour(lt) IN (10, 11, 12, 13, 18, 19, 20, 21) THEN
        CASE WHEN month(lt) IN (1, 2, 7, 12) THEN 'P1' WHEN month(lt) IN (3, 11) THEN 'P2'
             WHEN month(lt) IN (6, 8, 9) THEN 'P3' ELSE 'P4' END
      ELSE
        CASE WHEN month(lt) IN (1, 2, 7, 12) THEN 'P2' WHEN month(lt) IN (3, 11) THEN 'P3'
             WHEN month(lt) IN (6, 8, 9) THEN 'P4' ELSE 'P5' END
    END AS period
  FROM r
), cycles AS (
  SELECT bm.meter_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM bm, range(DATE '2025-09-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(d)
), periods AS (SELECT unnest(['P1', 'P2', 'P3', 'P4', 'P5', 'P6']) AS period)
SELECT c.meter_id, c.year, c.month, pr.period, CAST(round(greatest(COALESCE(max(p.v), 0), 0), 3) AS DECIMAL(18,3)) AS max_kw
FROM cycles c CROSS JOIN periods pr
LEFT JOIN p ON p.meter_id = c.meter_id AND p.year = c.year AND p.month = c.month AND p.period = pr.period
GROUP BY 1, 2, 3, 4
