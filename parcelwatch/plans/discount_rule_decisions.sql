-- Shipping-discount rule decisions for every order of the current snapshot, default parameters (DuckDB).
WITH l AS (
  SELECT DISTINCT order_number, line_item_id, fulfillment_create_date, buyer_id, seller_id, paid_price, exchange_rate,
         tracking_number, shipping_sub_region_name
  FROM order_lines WHERE ds = (SELECT max(ds) FROM order_lines)
),
o AS (
  SELECT order_number, min(fulfillment_create_date) AS order_ts, min(buyer_id) AS buyer_id, min(seller_id) AS seller_id,
         CAST(avg(CAST(paid_price * exchange_rate AS DECIMAL(28, 10))) AS DOUBLE) AS avg_price,
         count(CASE WHEN paid_price * exchange_rate < 1.0 THEN 1 END) AS cheap,
         count(DISTINCT tracking_number) AS packages
  FROM l GROUP BY order_number
),
r AS (
  SELECT order_number, shipping_sub_region_name AS region,
         row_number() OVER (PARTITION BY order_number ORDER BY count(*) DESC, shipping_sub_region_name ASC NULLS LAST) AS rn
  FROM l GROUP BY order_number, shipping_sub_region_name
),
f AS (
  SELECT o.*, r.region, sp.seller_type,
         row_number() OVER (PARTITION BY o.buyer_id ORDER BY o.order_ts, o.order_number) = 1 AS is_new
  FROM o LEFT JOIN r ON o.order_number = r.order_number AND r.rn = 1
  LEFT JOIN seller_profiles sp ON o.seller_id = sp.seller_id
)
SELECT order_number, order_ts, buyer_id, seller_id, packages,
       coalesce(avg_price < 1.0 AND cheap > 10 AND is_new AND seller_type IS NOT NULL
                AND seller_type NOT IN ('Flagship', 'Certified') AND region = 'HIGH_RISK_REGION', false) AS block_shipping_discount,
       seller_type IS NULL AS seller_type_missing
FROM f
