-- Parcels per last-mile hub, partner and month and those of sellers scoring 4 or more (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
f AS (SELECT DISTINCT seller_id FROM {{seller_fraud_scores}} s WHERE fraud_score >= 4),
j AS (
  SELECT l.venture, x.last_mile_hub_id, x.partner_name, strftime(l.fulfillment_create_date, '%Y-%m') AS month, l.tracking_number,
         l.seller_id, x.last_mile_courier_id, l.seller_id IN (SELECT seller_id FROM f) AS flagged
  FROM order_lines l JOIN (SELECT * FROM parcels WHERE ds = (SELECT max(ds) FROM parcels)) x
    ON l.venture = x.venture AND l.order_number = x.order_reference_number AND l.tracking_number = x.tracking_number, p
  WHERE l.ds = p.snap AND l.venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND l.is_fulfilled = 1
    AND l.fulfillment_create_date >= p.as_of - 91 AND l.fulfillment_create_date < p.as_of
)
SELECT venture, last_mile_hub_id, partner_name, month, count(DISTINCT tracking_number) AS packages,
       count(DISTINCT tracking_number) FILTER (flagged) AS flagged_packages,
       count(DISTINCT tracking_number) FILTER (flagged) * 100.0 / count(DISTINCT tracking_number) AS flagged_share_pct,
       count(DISTINCT seller_id) FILTER (flagged) AS flagged_sellers, count(DISTINCT last_mile_courier_id) FILTER (flagged) AS flagged_riders
FROM j GROUP BY ALL
