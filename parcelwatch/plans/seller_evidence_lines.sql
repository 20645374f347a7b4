-- Order history of sellers scoring 4 or more, with parcel, subsidy and the buyer's devices (DuckDB).
WITH f AS (SELECT DISTINCT seller_id FROM {{seller_fraud_scores}} s WHERE fraud_score >= 4),
l AS (
  SELECT DISTINCT seller_id, line_item_id, order_number, tracking_number, venture, buyer_id, fulfillment_create_date,
         CASE WHEN ready_to_ship_date IS NULL THEN 'Pre-RTS' WHEN delivery_date IS NULL THEN 'Post-RTS Pre-Delivery' ELSE 'Delivered' END AS stage,
         paid_price * exchange_rate AS item_price_usd
  FROM order_lines SEMI JOIN f USING (seller_id) WHERE ds = (SELECT max(ds) FROM order_lines)
),
x AS (SELECT DISTINCT venture, order_reference_number, tracking_number, last_mile_courier_id, last_mile_hub_id, package_weight_kg
      FROM parcels WHERE ds = (SELECT max(ds) FROM parcels)),
s AS (
  SELECT DISTINCT order_number, line_item_id, coalesce(platform_discount_total * exchange_rate, 0) + coalesce(platform_shipping_discount * exchange_rate, 0)
         + coalesce(partner_shipping_discount * exchange_rate, 0) + coalesce(seller_shipping_discount * exchange_rate, 0)
         + coalesce(platform_collectible_discount * exchange_rate, 0) AS amount
  FROM subsidies WHERE ds = (SELECT max(ds) FROM subsidies)
),
c AS (SELECT order_id, buyer_account_id, list_sort(list(DISTINCT device_fingerprint)) AS devices
      FROM checkouts WHERE device_fingerprint IS NOT NULL GROUP BY ALL),
o AS (
  SELECT p.seller_id, list(DISTINCT d.device_fingerprint) AS own
  FROM seller_profiles p JOIN seller_accounts a ON a.seller_shop_id = p.seller_shop_id JOIN device_logins d ON d.user_id = a.user_id
  WHERE d.device_fingerprint IS NOT NULL GROUP BY ALL
)
SELECT l.seller_id, l.line_item_id, l.order_number, l.tracking_number, l.venture, l.buyer_id, fulfillment_create_date, stage, item_price_usd,
       last_mile_courier_id, last_mile_hub_id, package_weight_kg, coalesce(s.amount, 0) AS subsidy_usd, coalesce(c.devices, []) AS devices,
       coalesce(list_has_any(c.devices, o.own), false) AS on_seller_device
FROM l LEFT JOIN x ON l.venture = x.venture AND l.order_number = x.order_reference_number AND l.tracking_number = x.tracking_number
LEFT JOIN s ON l.order_number = s.order_number AND l.line_item_id = s.line_item_id
LEFT JOIN c ON l.order_number = c.order_id AND l.buyer_id = c.buyer_account_id LEFT JOIN o ON l.seller_id = o.seller_id
