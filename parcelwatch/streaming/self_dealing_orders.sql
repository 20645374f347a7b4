-- Orders checked out on a device of the seller's own shop, as of the last snapshot before the checkout arrived (DuckDB).
WITH b AS (SELECT DISTINCT ds FROM seller_accounts),
c AS (
  SELECT DISTINCT order_id, buyer_account_id, device_fingerprint, upper(trim(venture_code)) AS venture, created_at,
         (SELECT max(ds) FROM b WHERE b.ds < substr(checkouts.ds, 1, 8)) AS biz
  FROM checkouts WHERE CAST(strptime(substr(ds, 1, 8), '%Y%m%d') AS DATE) - CAST(created_at AS DATE) <= 10
),
l AS (SELECT DISTINCT order_number, buyer_id, seller_id, fulfillment_create_date AS t FROM order_lines WHERE ds = (SELECT max(ds) FROM order_lines)),
d AS (
  SELECT DISTINCT a.ds AS biz, a.seller_shop_id, g.device_fingerprint, upper(trim(g.venture_code)) AS venture
  FROM seller_accounts a JOIN device_logins g ON a.user_id = g.user_id
  WHERE substr(g.ds, 1, 8) BETWEEN strftime(strptime(a.ds, '%Y%m%d') - INTERVAL 30 DAY, '%Y%m%d') AND a.ds
)
SELECT DISTINCT l.order_number, l.seller_id, l.buyer_id, c.device_fingerprint, p.seller_shop_id
FROM c JOIN l ON l.order_number = c.order_id AND l.buyer_id = c.buyer_account_id AND l.t BETWEEN c.created_at - INTERVAL 24 HOUR AND c.created_at + INTERVAL 24 HOUR
JOIN seller_profiles p ON p.seller_id = l.seller_id
JOIN d ON d.biz = c.biz AND d.seller_shop_id = p.seller_shop_id AND d.device_fingerprint = c.device_fingerprint AND d.venture = c.venture
