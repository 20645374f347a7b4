-- Parcels shipped inside versus outside the seller's region per market and month (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
l AS (
  SELECT venture, strftime(fulfillment_create_date, '%Y-%m') AS month,
         CASE WHEN seller_region_id = shipping_region_id THEN 'REGION_MATCH' ELSE 'REGION_MISMATCH' END AS region_flag,
         tracking_number, order_number
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND payment_method IS NOT NULL AND category_level2_name IS NOT NULL
    AND category_level2_name NOT IN ('Packaging Material', 'Logistics Services', 'Platform Services', 'Seller Tools')
    AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of
),
t AS (SELECT venture, month, count(DISTINCT tracking_number) AS n FROM l GROUP BY ALL)
SELECT l.venture, l.month, region_flag, count(DISTINCT tracking_number) AS packages,
       count(DISTINCT order_number) AS orders,
       CAST(round(CAST(count(DISTINCT tracking_number) * 100.0 / max(t.n) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS share_pct
FROM l JOIN t ON l.venture = t.venture AND l.month = t.month
GROUP BY l.venture, l.month, region_flag
