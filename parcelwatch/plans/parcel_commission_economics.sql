-- Per parcel of the high-risk 3PL flow over 120 days: value, items, weights, ratio and zone at 0.25 USD (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
l AS (
  SELECT DISTINCT venture, order_number, tracking_number, seller_id, shop_account_name, fulfillment_create_date,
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
         sum(CAST(l.paid_price * l.exchange_rate AS DECIMAL(28, 10))) AS value,
         count(DISTINCT l.line_item_id) AS items_in_package,
         CAST(avg(CAST(x.package_weight_kg AS DECIMAL(28, 10))) AS DOUBLE) AS avg_weight_kg,
         CAST(avg(CAST(x.chargeable_weight_kg AS DECIMAL(28, 10))) AS DOUBLE) AS avg_chargeable_weight_kg
  FROM l LEFT JOIN (SELECT * FROM parcels WHERE ds = (SELECT max(ds) FROM parcels)) x
    ON l.venture = x.venture AND l.order_number = x.order_reference_number AND l.tracking_number = x.tracking_number
  GROUP BY ALL
)
SELECT venture, order_number, tracking_number, seller_id, shop_account_name, month,
       CAST(value AS DOUBLE) AS total_item_value_usd, items_in_package,
       CAST(round(CAST(value / items_in_package AS DECIMAL(38, 10)), 4) AS DOUBLE) AS avg_item_value_usd,
       avg_weight_kg, avg_chargeable_weight_kg,
       CAST(round(CAST(0.25 / nullif(CAST(value AS DOUBLE), 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS arbitrage_ratio,
       CASE WHEN 0.25 / nullif(CAST(value AS DOUBLE), 0) > 3 THEN 'Extreme Arbitrage (>3x)'
            WHEN 0.25 / nullif(CAST(value AS DOUBLE), 0) > 2 THEN 'High Arbitrage (2x to 3x)'
            WHEN 0.25 / nullif(CAST(value AS DOUBLE), 0) > 1 THEN 'Arbitrage Zone (1x to 2x)'
            ELSE 'No Arbitrage (<1x)' END AS arbitrage_zone
FROM e
