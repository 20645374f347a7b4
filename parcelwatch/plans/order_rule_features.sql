-- Order-level rule inputs for every order of the current snapshot, threshold 1.0 USD (DuckDB).
WITH l AS (
  SELECT DISTINCT order_number, line_item_id, fulfillment_create_date, buyer_id, seller_id, paid_price, exchange_rate,
         tracking_number, shipping_sub_region_name
  FROM order_lines WHERE ds = (SELECT max(ds) FROM order_lines)
),
o AS (
  SELECT order_number, min(fulfillment_create_date) AS order_ts, min(buyer_id) AS buyer_id, min(seller_id) AS seller_id,
         CAST(avg(CAST(paid_price * exchange_rate AS DECIMAL(28, 10))) AS DOUBLE) AS average_item_price_usd,
         count(CASE WHEN paid_price * exchange_rate < 1.0 THEN 1 END) AS items_below_threshold,
         count(DISTINCT tracking_number) AS packages
  FROM l GROUP BY order_number
),
r AS (
  SELECT order_number, shipping_sub_region_name AS shipping_region,
         row_number() OVER (PARTITION BY order_number ORDER BY count(*) DESC, shipping_sub_region_name ASC NULLS LAST) AS rn
  FROM l GROUP BY order_number, shipping_sub_region_name
)
SELECT o.order_number, o.order_ts, o.buyer_id, o.seller_id, average_item_price_usd, items_below_threshold, packages,
       r.shipping_region,
       CASE WHEN row_number() OVER (PARTITION BY o.buyer_id ORDER BY o.order_ts, o.order_number) = 1 THEN 'New Buyer'
            ELSE 'Repeat Buyer' END AS buyer_type,
       sp.seller_type, o.order_number IN (SELECT order_id FROM checkouts) AS has_checkout
FROM o LEFT JOIN r ON o.order_number = r.order_number AND r.rn = 1
LEFT JOIN seller_profiles sp ON o.seller_id = sp.seller_id
