-- Seller-months scoring 4 or more in which one last-mile rider carries at least half of the parcels (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
f AS (SELECT venture, month, seller_id, max(fraud_score) AS fraud_score
      FROM {{seller_fraud_scores}} s WHERE fraud_score >= 4 GROUP BY ALL),
j AS (
  SELECT l.venture, strftime(l.fulfillment_create_date, '%Y-%m') AS month, l.seller_id, x.last_mile_courier_id,
         l.tracking_number
  FROM order_lines l LEFT JOIN (SELECT * FROM parcels WHERE ds = (SELECT max(ds) FROM parcels)) x
    ON l.venture = x.venture AND l.order_number = x.order_reference_number AND l.tracking_number = x.tracking_number CROSS JOIN p
  WHERE l.ds = p.snap AND l.venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND l.is_fulfilled = 1
    AND l.fulfillment_create_date >= p.as_of - 91 AND l.fulfillment_create_date < p.as_of
),
k AS (SELECT j.* FROM j JOIN f ON j.venture = f.venture AND j.month = f.month AND j.seller_id = f.seller_id),
t AS (SELECT venture, month, seller_id, count(DISTINCT tracking_number) AS seller_packages,
             count(DISTINCT last_mile_courier_id) AS riders FROM k GROUP BY ALL),
r AS (SELECT venture, month, seller_id, last_mile_courier_id, count(DISTINCT tracking_number) AS pair_packages
      FROM k WHERE last_mile_courier_id IS NOT NULL GROUP BY ALL)
SELECT r.venture, r.month, r.seller_id, r.last_mile_courier_id, r.pair_packages, t.seller_packages, t.riders,
       CAST(round(CAST(r.pair_packages * 100.0 / t.seller_packages AS DECIMAL(38, 10)), 2) AS DOUBLE) AS share_pct,
       f.fraud_score
FROM r JOIN t ON r.venture = t.venture AND r.month = t.month AND r.seller_id = t.seller_id
       JOIN f ON r.venture = f.venture AND r.month = f.month AND r.seller_id = f.seller_id
WHERE r.pair_packages * 100 >= t.seller_packages * 50
