-- Zone summary as the original report computed it: every parcel snapshot joined, repeated lines kept (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
l AS (
  SELECT venture, order_number, tracking_number, seller_id, shop_account_name, fulfillment_create_date,
         line_item_id, paid_price, exchange_rate
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND payment_method IS NOT NULL AND delivery_partner_name = '3PL_PARTNER'
    AND shipping_sub_region_name = 'HIGH_RISK_REGION'
    AND fulfillment_create_date >= p.as_of - 120 AND fulfillment_create_date < p.as_of
),
e AS (
  SELECT l.venture, l.order_number, l.tracking_number, l.seller_id, l.shop_account_name,
         strftime(l.fulfillment_create_date, '%Y-%m') AS month,
         sum(CAST(l.paid_price * l.exchange_rate AS DECIMAL(28, 10))) AS value
  FROM l LEFT JOIN parcels x
    ON l.venture = x.venture AND l.order_number = x.order_reference_number AND l.tracking_number = x.tracking_number
  GROUP BY ALL
),
z AS (
  SELECT month, value,
         CAST(round(CAST(0.25 / nullif(CAST(value AS DOUBLE), 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ratio,
         CASE WHEN 0.25 / nullif(CAST(value AS DOUBLE), 0) > 3 THEN 1 WHEN 0.25 / nullif(CAST(value AS DOUBLE), 0) > 2 THEN 2
              WHEN 0.25 / nullif(CAST(value AS DOUBLE), 0) > 1 THEN 3 ELSE 4 END AS zone_no
  FROM e
),
a AS (
  SELECT month, 'HIGH_RISK_REGION' AS delivery_region, zone_no, count(*) AS package_count,
         sum(CAST(CAST(value AS DOUBLE) AS DECIMAL(28, 10))) AS v, avg(ratio) AS r
  FROM z GROUP BY ALL
)
SELECT month, delivery_region, CAST(zone_no AS INTEGER) AS zone_no,
       ['Extreme Arbitrage (>3x)', 'High Arbitrage (2x to 3x)', 'Arbitrage Zone (1x to 2x)', 'No Arbitrage (<1x)'][zone_no] AS arbitrage_zone,
       package_count, CAST(round(v, 2) AS DOUBLE) AS total_item_value_usd,
       CAST(round(package_count * 0.25, 2) AS DOUBLE) AS total_commission_usd,
       CAST(round(package_count * 0.25 - v, 2) AS DOUBLE) AS net_commission_over_value_usd,
       CAST(round(CAST(r AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_arbitrage_ratio,
       CAST(round(CAST(package_count * 100.0 / sum(package_count) OVER (PARTITION BY month, delivery_region) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pct_of_packages
FROM a
