-- Price table after whole-row replacements: the last valid change per month wins, NULL amounts become 0.
WITH ok AS (
  SELECT * FROM price_changes WHERE year IS NOT NULL AND month IS NOT NULL AND month BETWEEN 1 AND 12
), last AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY change_id DESC) = 1
), z AS (
  SELECT year, month,
    CASE WHEN p1_price IS NULL OR isnan(p1_price) THEN 0 ELSE p1_price END AS p1_price,
    CASE WHEN p2_price IS NULL OR isnan(p2_price) THEN 0 ELSE p2_price END AS p2_price,
    CASE WHEN p3_price IS NULL OR isnan(p3_price) THEN 0 ELSE p3_price END AS p3_price,
    CASE WHEN p4_price IS NULL OR isnan(p4_price) THEN 0 ELSE p4_price END AS p4_price,
    CASE WHEN p5_price IS NULL OR isnan(p5_price) THEN 0 ELSE p5_price END AS p5_price,
    CASE WHEN p6_price IS NULL OR isnan(p6_price) THEN 0 ELSE p6_price END AS p6_price,
    CASE WHEN capacity_fee IS NULL OR isnan(capacity_fee) THEN 0 ELSE capacity_fee END AS capacity_fee,
    CASE WHEN admin_fee IS NULL OR isnan(admin_fee) THEN 0 ELSE admin_fee END AS admin_fee
  FROM last
)
SELECT year, month, p1_price, p2_price, p3_price, p4_price, p5_price, p6_price, capacity_fee, admin_fee FROM z
UNION ALL
SELECT year, month, p1_price, p2_price, p3_price, p4_price, p5_price, p6_price, capacity_fee, admin_fee FROM tariff_prices t
WHERE NOT EXISTS (SELECT 1 FROM z WHERE z.year = t.year AND z.month = t.month)
