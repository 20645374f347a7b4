-- Shipping subsidies on orders of sellers scoring 4 or more that month against all others (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
f AS (SELECT DISTINCT venture, month, seller_id FROM {{seller_fraud_scores}} s WHERE fraud_score >= 4),
s AS (
  SELECT DISTINCT order_number, line_item_id, coalesce((coalesce(platform_shipping_discount, 0) + coalesce(partner_shipping_discount, 0)
         + coalesce(seller_shipping_discount, 0)) * exchange_rate, 0) AS amount
  FROM subsidies WHERE ds = (SELECT max(ds) FROM subsidies)
),
l AS (
  SELECT DISTINCT venture, strftime(fulfillment_create_date, '%Y-%m') AS month, seller_id, order_number, line_item_id
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1 AND payment_method IS NOT NULL
    AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of
),
o AS (
  SELECT l.venture, l.month, f.seller_id IS NOT NULL AS flagged, l.order_number, coalesce(sum(s.amount), 0) AS amount
  FROM l LEFT JOIN f ON l.venture = f.venture AND l.month = f.month AND l.seller_id = f.seller_id
  LEFT JOIN s ON l.order_number = s.order_number AND l.line_item_id = s.line_item_id GROUP BY ALL
)
SELECT venture, month, flagged, count(*) AS orders, count(*) FILTER (amount > 0) AS subsidised_orders, sum(amount) AS shipping_subsidy_usd,
       sum(amount) / count(*) AS subsidy_per_order_usd
FROM o GROUP BY ALL
