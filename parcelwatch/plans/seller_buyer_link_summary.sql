-- Per shop and buyer sharing a device: shared devices, link types found and the buyer's orders (DuckDB).
WITH p AS (
  SELECT CAST(strptime(max(ds), '%Y%m%d') AS DATE) - CAST(isodow(CAST(strptime(max(ds), '%Y%m%d') AS DATE)) - 1 AS INTEGER) AS biz
  FROM order_lines
),
pairs AS (
  SELECT s.venture, s.seller_shop_id, b.buyer_account_id, b.device_fingerprint, b.buyer_email, b.shipping_phone_number
  FROM {{seller_device_set}} s JOIN {{buyer_device_profile}} b
    ON s.device_fingerprint = b.device_fingerprint AND s.venture = b.venture
),
t AS (
  SELECT venture, seller_shop_id, buyer_account_id, 'shared_device' AS t FROM pairs
  UNION SELECT venture, seller_shop_id, buyer_account_id, 'shared_account' FROM pairs WHERE buyer_account_id IS NOT NULL
  UNION SELECT venture, seller_shop_id, buyer_account_id, 'shared_email' FROM pairs WHERE buyer_email IS NOT NULL
  UNION SELECT venture, seller_shop_id, buyer_account_id, 'shared_phone' FROM pairs WHERE shipping_phone_number IS NOT NULL
),
o AS (
  SELECT x.venture, x.seller_shop_id, x.buyer_account_id, count(DISTINCT c.order_id) AS orders
  FROM (SELECT DISTINCT venture, seller_shop_id, buyer_account_id, device_fingerprint FROM pairs) x
  JOIN checkouts c ON c.device_fingerprint = x.device_fingerprint AND upper(trim(c.venture_code)) = x.venture
   AND c.buyer_account_id = x.buyer_account_id, p
  WHERE substr(c.ds, 1, 8) BETWEEN strftime(p.biz - 30, '%Y%m%d') AND strftime(p.biz - 1, '%Y%m%d')
  GROUP BY ALL
),
d AS (SELECT venture, seller_shop_id, buyer_account_id, count(DISTINCT device_fingerprint) AS shared_devices FROM pairs GROUP BY ALL),
l AS (SELECT venture, seller_shop_id, buyer_account_id, list_sort(list(t)) AS link_types FROM t GROUP BY ALL)
SELECT d.venture, d.seller_shop_id, d.buyer_account_id, shared_devices, link_types,
       CAST(len(link_types) AS INTEGER) AS link_type_count, coalesce(o.orders, 0) AS orders
FROM d JOIN l USING (venture, seller_shop_id, buyer_account_id)
LEFT JOIN o USING (venture, seller_shop_id, buyer_account_id)
