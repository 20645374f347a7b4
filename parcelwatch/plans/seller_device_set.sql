-- Devices of seller staff in the 30 days up to the Monday of the snapshot week (DuckDB).
WITH p AS (
  SELECT CAST(strptime(max(ds), '%Y%m%d') AS DATE) - CAST(isodow(CAST(strptime(max(ds), '%Y%m%d') AS DATE)) - 1 AS INTEGER) AS biz
  FROM order_lines
),
acc AS (
  SELECT a.user_id, a.seller_shop_id FROM seller_accounts a, p
  WHERE a.ds = (SELECT max(ds) FROM seller_accounts, p WHERE ds <= strftime(p.biz, '%Y%m%d'))
)
SELECT acc.seller_shop_id, g.device_fingerprint, upper(trim(g.venture_code)) AS venture,
       count(DISTINCT (g.user_id, g.ds, g.login_at, g.venture_code, g.device_fingerprint, g.app_version)) AS logins,
       count(DISTINCT g.user_id) AS users
FROM device_logins g JOIN acc ON g.user_id = acc.user_id, p
WHERE substr(g.ds, 1, 8) BETWEEN strftime(p.biz - 30, '%Y%m%d') AND strftime(p.biz, '%Y%m%d')
  AND g.device_fingerprint IS NOT NULL
GROUP BY ALL
