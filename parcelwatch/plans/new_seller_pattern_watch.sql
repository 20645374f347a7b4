-- Sellers registered in the 90 days before the snapshot date already scoring 4 or more (DuckDB).
WITH p AS (SELECT CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
b AS (
  SELECT venture, seller_id, month, arg_max(fraud_score, (fraud_score, total_packages, fraud_class)) AS fraud_score,
         arg_max(fraud_class, (fraud_score, total_packages, fraud_class)) AS fraud_class
  FROM {{seller_fraud_scores}} s WHERE fraud_score >= 4 GROUP BY ALL
)
SELECT b.venture, b.seller_id, b.month, CAST(b.fraud_score AS INTEGER) AS fraud_score, b.fraud_class, sp.registered_at,
       sp.seller_type, CAST(p.as_of - CAST(sp.registered_at AS DATE) AS INTEGER) AS days_since_registration
FROM b JOIN seller_profiles sp ON b.seller_id = sp.seller_id, p
WHERE sp.registered_at >= p.as_of - 90 AND sp.registered_at < p.as_of
