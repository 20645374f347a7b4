-- Devices ordering the same item month after month in the high-risk 3PL flow over 180 days (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
d AS (
  SELECT c.buyer_device_id AS device, l.sku_id, l.line_item_id, l.order_number,
         year(l.fulfillment_create_date) * 12 + month(l.fulfillment_create_date) - 1 AS m
  FROM order_lines l JOIN checkouts c ON c.buyer_account_id = l.buyer_id AND c.order_id = l.order_number, p
  WHERE l.ds = p.snap AND l.venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND l.is_fulfilled = 1
    AND l.payment_method IS NOT NULL AND l.delivery_partner_name = '3PL_PARTNER'
    AND l.shipping_sub_region_name = 'HIGH_RISK_REGION'
    AND l.fulfillment_create_date >= p.as_of - 180 AND l.fulfillment_create_date < p.as_of
    AND c.buyer_device_id IS NOT NULL
),
g AS (
  SELECT device, sku_id, m, count(DISTINCT line_item_id) AS lines, count(DISTINCT order_number) AS orders
  FROM d GROUP BY ALL
),
w AS (
  SELECT *, lag(m) OVER (PARTITION BY device, sku_id ORDER BY m) AS prev,
         m - row_number() OVER (PARTITION BY device, sku_id ORDER BY m) AS island
  FROM g
)
SELECT device, sku_id, printf('%04d-%02d', CAST(m // 12 AS INTEGER), CAST(m % 12 + 1 AS INTEGER)) AS month, lines, orders,
       coalesce(prev = m - 1, false) AS repeat_of_previous,
       CAST(row_number() OVER (PARTITION BY device, sku_id, island ORDER BY m) AS INTEGER) AS run_months
FROM w
