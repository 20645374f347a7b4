-- Buyer identities per device in the 30 days before the Monday of the snapshot week (DuckDB).
WITH p AS (
  SELECT CAST(strptime(max(ds), '%Y%m%d') AS DATE) - CAST(isodow(CAST(strptime(max(ds), '%Y%m%d') AS DATE)) - 1 AS INTEGER) AS biz
  FROM order_lines
)
SELECT device_fingerprint, upper(trim(venture_code)) AS venture, buyer_account_id, buyer_email, shipping_phone_number,
       count(DISTINCT order_id) AS orders
FROM checkouts, p
WHERE substr(ds, 1, 8) BETWEEN strftime(p.biz - 30, '%Y%m%d') AND strftime(p.biz - 1, '%Y%m%d')
  AND device_fingerprint IS NOT NULL
GROUP BY ALL
