-- Orders without a checkout, on two devices, and checkout orders without lines (DuckDB).
WITH l AS (
  SELECT DISTINCT venture, strftime(fulfillment_create_date, '%Y-%m') AS month, order_number, buyer_id
  FROM order_lines WHERE ds = (SELECT max(ds) FROM order_lines)
),
per AS (
  SELECT l.venture, l.month, l.order_number, count(c.order_id) > 0 AS has,
         count(DISTINCT c.device_fingerprint) AS devices
  FROM l LEFT JOIN checkouts c ON c.order_id = l.order_number AND c.buyer_account_id = l.buyer_id
  GROUP BY ALL
),
orphan AS (
  SELECT order_id, count(DISTINCT device_fingerprint) AS devices FROM checkouts
  WHERE order_id NOT IN (SELECT order_number FROM l) GROUP BY order_id
)
SELECT venture, month, count(*) AS orders, count(CASE WHEN NOT has THEN 1 END) AS orders_without_checkout,
       count(CASE WHEN devices > 1 THEN 1 END) AS orders_with_two_devices,
       CAST(round(CAST(count(CASE WHEN NOT has THEN 1 END) * 100.0 / count(*) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS missing_pct
FROM per GROUP BY venture, month
UNION ALL
SELECT NULL, NULL, count(*), 0, count(CASE WHEN devices > 1 THEN 1 END), 0.0 FROM orphan HAVING count(*) > 0
