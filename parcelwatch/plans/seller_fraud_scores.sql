-- Monthly seller scores as of the newest order-line snapshot date (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
lines AS (
  SELECT DISTINCT venture, seller_id, shop_account_name, tracking_number, order_number, line_item_id, buyer_id,
         paid_price, exchange_rate, delivery_partner_name, seller_region_id, shipping_region_id, payment_method,
         shipping_sub_region_name, category_level2_name, fulfillment_create_date,
         strftime(fulfillment_create_date, '%Y-%m') AS month
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of
),
pm AS (
  SELECT venture, seller_id, shop_account_name, month,
         count(DISTINCT tracking_number) AS total_packages, count(DISTINCT order_number) AS total_orders,
         count(DISTINCT line_item_id) AS total_items, count(DISTINCT buyer_id) AS unique_buyers,
         count(DISTINCT tracking_number) * 1.0 AS pk, count(DISTINCT order_number) * 1.0 AS od, count(DISTINCT line_item_id) * 1.0 AS it,
         avg(CAST(paid_price * exchange_rate AS DECIMAL(28, 10))) AS price,
         count(DISTINCT CASE WHEN delivery_partner_name = '3PL_PARTNER' THEN tracking_number END) * 1.0 AS partner_pk,
         count(DISTINCT CASE WHEN seller_region_id = shipping_region_id THEN tracking_number END) * 1.0 AS intra_pk
  FROM lines WHERE payment_method IS NOT NULL
  GROUP BY venture, seller_id, shop_account_name, month
),
parcel AS (
  SELECT venture, order_reference_number, tracking_number, package_weight_kg, last_mile_courier_id,
         CASE WHEN package_height >= package_width AND package_height >= package_length THEN package_height
              WHEN package_width >= package_height AND package_width >= package_length THEN package_width
              ELSE package_length END AS max_dim
  FROM parcels WHERE ds = (SELECT max(ds) FROM parcels)
),
lm AS (
  SELECT l.seller_id, l.month,
         CAST(round(CAST(avg(x.max_dim) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_max_dimension_cm,
         CAST(round(CAST(avg(CAST(x.package_weight_kg AS DECIMAL(28, 10))) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS avg_package_weight_kg,
         CAST(round(CAST(count(DISTINCT l.tracking_number) * 1.0 / nullif(count(DISTINCT x.last_mile_courier_id), 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS packages_per_courier
  FROM lines l JOIN parcel x
    ON l.venture = x.venture AND l.order_number = x.order_reference_number AND l.tracking_number = x.tracking_number
  GROUP BY l.seller_id, l.month
),
m AS (
  SELECT pm.venture, pm.seller_id, pm.shop_account_name, pm.month, total_packages, total_orders, total_items, unique_buyers,
         CAST(round(CAST(pk / nullif(od, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS packages_per_order,
         CAST(round(CAST(it / nullif(pk, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS items_per_package,
         CAST(round(CAST(price AS DECIMAL(38, 10)), 4) AS DOUBLE) AS avg_paid_price_usd,
         CAST(round(CAST(partner_pk * 100 / nullif(pk, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS partner_package_share_pct,
         CAST(round(CAST(intra_pk * 100 / nullif(pk, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS intra_region_share_pct,
         lm.avg_max_dimension_cm, lm.avg_package_weight_kg, lm.packages_per_courier
  FROM pm LEFT JOIN lm ON pm.seller_id = lm.seller_id AND pm.month = lm.month
),
f AS (
  SELECT *,
    CASE WHEN packages_per_order > 2 THEN 1 ELSE 0 END AS flag_split_packaging,
    CASE WHEN items_per_package <= 1.2 THEN 1 ELSE 0 END AS flag_no_consolidation,
    CASE WHEN avg_package_weight_kg < 0.2 THEN 1 ELSE 0 END AS flag_low_weight,
    CASE WHEN avg_max_dimension_cm BETWEEN 10 AND 30 THEN 1 ELSE 0 END AS flag_small_dimension,
    CASE WHEN avg_paid_price_usd < 0.25 THEN 1 ELSE 0 END AS flag_below_arbitrage,
    CASE WHEN partner_package_share_pct > 50 THEN 1 ELSE 0 END AS flag_high_partner_share,
    CASE WHEN packages_per_courier > 100 THEN 1 ELSE 0 END AS flag_high_packages_per_courier,
    CASE WHEN intra_region_share_pct > 50 THEN 1 ELSE 0 END AS flag_geographic_concentration
  FROM m
)
SELECT *,
  flag_split_packaging + flag_no_consolidation + flag_low_weight + flag_small_dimension + flag_below_arbitrage
    + flag_high_partner_share + flag_high_packages_per_courier + flag_geographic_concentration AS fraud_score,
  CASE WHEN flag_split_packaging + flag_no_consolidation + flag_low_weight + flag_small_dimension + flag_below_arbitrage
         + flag_high_partner_share + flag_high_packages_per_courier + flag_geographic_concentration >= 6 THEN 'HIGH CONFIDENCE FRAUD'
       WHEN flag_split_packaging + flag_no_consolidation + flag_low_weight + flag_small_dimension + flag_below_arbitrage
         + flag_high_partner_share + flag_high_packages_per_courier + flag_geographic_concentration >= 4 THEN 'INVESTIGATE'
       ELSE 'NORMAL' END AS fraud_class
FROM f
