-- Each seller's monthly parcels above its own earlier monthly mean, 0.25 USD per parcel (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
m AS (
  SELECT venture, seller_id, strftime(fulfillment_create_date, '%Y-%m') AS month, count(DISTINCT tracking_number) AS packages
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND payment_method IS NOT NULL
    AND fulfillment_create_date >= p.as_of - 456 AND fulfillment_create_date < p.as_of
  GROUP BY ALL
),
b AS (
  SELECT venture, seller_id, CAST(round(CAST(avg(packages) AS DECIMAL(38, 10)), 0) AS DOUBLE) AS baseline
  FROM m, p WHERE month < strftime(p.as_of - 90, '%Y-%m') GROUP BY ALL
)
SELECT m.venture, m.seller_id, month, packages, baseline,
       CASE WHEN baseline IS NULL THEN CAST(packages AS DOUBLE) ELSE greatest(0.0, packages - baseline) END AS excess_packages,
       CASE WHEN baseline IS NULL THEN CAST(packages AS DOUBLE) ELSE greatest(0.0, packages - baseline) END * 0.25 AS leakage_usd
FROM m LEFT JOIN b ON m.venture = b.venture AND m.seller_id = b.seller_id
