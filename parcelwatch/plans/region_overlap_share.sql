-- Share of flagged seller-months' orders shipped within the seller's region (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
f AS (SELECT DISTINCT venture, seller_id, month FROM {{seller_fraud_scores}} s WHERE fraud_score >= 4),
l AS (
  SELECT DISTINCT venture, seller_id, strftime(fulfillment_create_date, '%Y-%m') AS month, order_number,
         seller_region_id, shipping_region_id
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND payment_method IS NOT NULL
    AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of
)
SELECT l.venture, l.month, count(DISTINCT order_number) AS flagged_orders,
       count(DISTINCT CASE WHEN seller_region_id = shipping_region_id THEN order_number END) AS overlap_orders,
       CAST(round(CAST(count(DISTINCT CASE WHEN seller_region_id = shipping_region_id THEN order_number END) * 100.0
             / count(DISTINCT order_number) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS overlap_share_pct
FROM l JOIN f ON l.venture = f.venture AND l.seller_id = f.seller_id AND l.month = f.month
GROUP BY l.venture, l.month
