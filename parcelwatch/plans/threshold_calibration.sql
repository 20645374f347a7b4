-- Medians of packages per order and per courier by market and dominant category of each seller-month (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
lines AS (
  SELECT DISTINCT venture, seller_id, shop_account_name, tracking_number, order_number, line_item_id, buyer_id,
         paid_price, exchange_rate, delivery_partner_name, seller_region_id, shipping_region_id, payment_method,
         shipping_sub_region_name, category_level2_name, fulfillment_create_date,
         strftime(fulfillment_create_date, '%Y-%m') AS month
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of AND payment_method IS NOT NULL
),
g AS (
  SELECT venture, seller_id, shop_account_name, month, category_level2_name AS group_value,
         row_number() OVER (PARTITION BY venture, seller_id, shop_account_name, month
                            ORDER BY count(*) DESC, category_level2_name ASC NULLS LAST) AS rn
  FROM lines GROUP BY venture, seller_id, shop_account_name, month, category_level2_name
),
r AS (
  SELECT s.venture, g.group_value, s.packages_per_order, s.packages_per_courier
  FROM {{seller_fraud_scores}} s LEFT JOIN g
    ON s.venture = g.venture AND s.seller_id = g.seller_id AND s.shop_account_name IS NOT DISTINCT FROM g.shop_account_name
   AND s.month = g.month AND g.rn = 1
)
SELECT venture, group_value, count(*) AS sellers,
       CAST(median(packages_per_order) AS DOUBLE) AS median_packages_per_order,
       CAST(median(packages_per_courier) AS DOUBLE) AS median_packages_per_courier
FROM r GROUP BY venture, group_value
