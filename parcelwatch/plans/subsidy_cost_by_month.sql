-- Subsidy cost in USD per market, month and sub-region of the base lines (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
l AS (
  SELECT DISTINCT venture, fulfillment_create_date, shipping_sub_region_name, order_number, line_item_id, actual_gmv,
         exchange_rate
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND payment_method IS NOT NULL AND category_level2_name IS NOT NULL
    AND category_level2_name NOT IN ('Packaging Material', 'Logistics Services', 'Platform Services', 'Seller Tools')
    AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of
),
s AS (
  SELECT order_number, line_item_id,
         sum(CAST(coalesce(platform_discount_total * exchange_rate, 0) AS DECIMAL(28, 10))) AS a,
         sum(CAST(coalesce(platform_shipping_discount * exchange_rate, 0) AS DECIMAL(28, 10))) AS b,
         sum(CAST(coalesce(partner_shipping_discount * exchange_rate, 0) AS DECIMAL(28, 10))) AS c,
         sum(CAST(coalesce(seller_shipping_discount * exchange_rate, 0) AS DECIMAL(28, 10))) AS d,
         sum(CAST(coalesce(platform_collectible_discount * exchange_rate, 0) AS DECIMAL(28, 10))) AS e
  FROM (SELECT DISTINCT * FROM subsidies WHERE ds = (SELECT max(ds) FROM subsidies)) GROUP BY ALL
)
SELECT l.venture, strftime(l.fulfillment_create_date, '%Y-%m') AS month, l.shipping_sub_region_name,
       count(DISTINCT l.line_item_id) AS lines,
       CAST(sum(CAST(l.actual_gmv * l.exchange_rate AS DECIMAL(28, 10))) AS DOUBLE) AS gmv_usd,
       CAST(coalesce(sum(s.a), 0) AS DOUBLE) AS platform_discount_usd,
       CAST(coalesce(sum(s.b), 0) AS DOUBLE) AS platform_shipping_discount_usd,
       CAST(coalesce(sum(s.c), 0) AS DOUBLE) AS partner_shipping_discount_usd,
       CAST(coalesce(sum(s.d), 0) AS DOUBLE) AS seller_shipping_discount_usd,
       CAST(coalesce(sum(s.e), 0) AS DOUBLE) AS collectible_discount_usd
FROM l LEFT JOIN s ON l.order_number = s.order_number AND l.line_item_id = s.line_item_id
GROUP BY ALL
