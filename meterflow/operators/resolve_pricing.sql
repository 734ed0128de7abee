-- Effective prices per billing month with the standing overrides: capacity fee 4.5 every
-- month and P6 free in January 2026; otherwise the saved price, else 0.
WITH months AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM range(DATE '2025-09-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(d)
)
SELECT m.year, m.month,
  COALESCE(p.p1_price, 0) AS p1_price, COALESCE(p.p2_price, 0) AS p2_price, COALESCE(p.p3_price, 0) AS p3_price,
  COALESCE(p.p4_price, 0) AS p4_price, COALESCE(p.p5_price, 0) AS p5_price,
  CASE WHEN m.year = 2026 AND m.month = 1 THEN 0 ELSE COALESCE(p.p6_price, 0) END AS p6_price,
  4.5 AS capacity_fee, COALESCE(p.admin_fee, 0) AS admin_fee
FROM months m LEFT JOIN tariff_prices p ON p.year = m.year AND p.month = m.month
