-- The 100 highest-risk seller-months by score, then parcels, then key order (DuckDB).
SELECT CAST(row_number() OVER (ORDER BY fraud_score DESC, total_packages DESC, venture, seller_id, month, shop_account_name NULLS FIRST) AS INTEGER) AS rank,
       venture, seller_id, shop_account_name, month, total_packages, CAST(fraud_score AS INTEGER) AS fraud_score, fraud_class
FROM {{seller_fraud_scores}} s
QUALIFY rank <= 100
