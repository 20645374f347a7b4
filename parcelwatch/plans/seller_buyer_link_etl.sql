-- Link edges for the Monday of the snapshot week: shops and buyers sharing a device and market (DuckDB).
WITH p AS (
  SELECT CAST(strptime(max(ds), '%Y%m%d') AS DATE) - CAST(isodow(CAST(strptime(max(ds), '%Y%m%d') AS DATE)) - 1 AS INTEGER) AS biz
  FROM order_lines
),
acc AS (
  SELECT a.user_id, a.seller_shop_id FROM seller_accounts a, p
  WHERE a.ds = (SELECT max(ds) FROM seller_accounts, p WHERE ds <= strftime(p.biz, '%Y%m%d'))
),
s AS (
  SELECT DISTINCT acc.seller_shop_id, g.device_fingerprint AS device, lower(trim(g.venture_code)) AS v
  FROM device_logins g JOIN acc ON g.user_id = acc.user_id, p
  WHERE substr(g.ds, 1, 8) BETWEEN strftime(p.biz - 30, '%Y%m%d') AND strftime(p.biz, '%Y%m%d')
),
b AS (
  SELECT DISTINCT device_fingerprint AS device, lower(trim(venture_code)) AS v, buyer_account_id, buyer_email,
         shipping_phone_number
  FROM checkouts, p
  WHERE substr(ds, 1, 8) BETWEEN strftime(p.biz - 30, '%Y%m%d') AND strftime(p.biz - 1, '%Y%m%d')
),
e AS (
  SELECT s.seller_shop_id, s.device || '_' || b.v AS connection_key, 'shared_device' AS connection_type, s.v FROM s JOIN b ON s.device = b.device AND s.v = b.v
  UNION ALL
  SELECT s.seller_shop_id, s.device || '_' || b.buyer_email, 'shared_email', s.v FROM s JOIN b ON s.device = b.device AND s.v = b.v
  UNION ALL
  SELECT s.seller_shop_id, s.device || '_' || CAST(b.buyer_account_id AS VARCHAR), 'shared_account', s.v FROM s JOIN b ON s.device = b.device AND s.v = b.v
  UNION ALL
  SELECT s.seller_shop_id, s.device || '_' || b.shipping_phone_number, 'shared_phone', s.v FROM s JOIN b ON s.device = b.device AND s.v = b.v
)
SELECT DISTINCT seller_shop_id, connection_key, connection_type, strftime(p.biz, '%Y%m%d') AS ds, upper(v) AS venture
FROM e, p WHERE connection_key IS NOT NULL
