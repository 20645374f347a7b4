-- Split items and commission paid per seller scoring 4 or more, 91-day window, 0.25 USD per item and parcel (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
f AS (SELECT DISTINCT seller_id FROM {{seller_fraud_scores}} s WHERE fraud_score >= 4),
l AS (
  SELECT venture, seller_id, order_number, line_item_id, tracking_number
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of
    AND seller_id IN (SELECT seller_id FROM f)
),
sp AS (SELECT order_number FROM l GROUP BY order_number HAVING count(DISTINCT tracking_number) > 1)
SELECT venture, seller_id,
       count(DISTINCT CASE WHEN order_number IN (SELECT order_number FROM sp) THEN line_item_id END) AS split_items,
       count(DISTINCT CASE WHEN order_number IN (SELECT order_number FROM sp) THEN line_item_id END) * 0.25 AS penalty_usd,
       count(DISTINCT tracking_number) AS parcels, count(DISTINCT tracking_number) * 0.25 AS commission_paid_usd
FROM l GROUP BY venture, seller_id
