-- Undelivered parcels of sellers scoring 4 or more, with the 0.25 USD commission each would save (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
f AS (SELECT DISTINCT seller_id FROM {{seller_fraud_scores}} s WHERE fraud_score >= 4),
l AS (
  SELECT venture, order_number, tracking_number, seller_id,
         CASE WHEN ready_to_ship_date IS NULL THEN 'Pre-RTS' WHEN delivery_date IS NULL THEN 'Post-RTS Pre-Delivery'
              ELSE 'Delivered' END AS stage
  FROM order_lines, p
  WHERE ds = p.snap AND is_fulfilled = 1
    AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of
    AND seller_id IN (SELECT seller_id FROM f)
)
SELECT venture, order_number, tracking_number, min(seller_id) AS seller_id,
       CASE WHEN bool_or(stage = 'Post-RTS Pre-Delivery') THEN 'Post-RTS Pre-Delivery' ELSE 'Pre-RTS' END AS stage,
       0.25 AS saving_usd
FROM l GROUP BY venture, order_number, tracking_number
HAVING NOT bool_or(stage = 'Delivered')
