-- Buyers whose checkout devices were used by staff of two or more shops of sellers scoring 4 or more (DuckDB).
WITH f AS (
  SELECT DISTINCT p.seller_shop_id FROM seller_profiles p
  WHERE p.seller_shop_id IS NOT NULL AND p.seller_id IN (SELECT seller_id FROM {{seller_fraud_scores}} s WHERE fraud_score >= 4)
),
s AS (SELECT DISTINCT seller_shop_id, device_fingerprint, venture FROM {{seller_device_set}} x
      WHERE seller_shop_id IN (SELECT seller_shop_id FROM f)),
b AS (SELECT DISTINCT device_fingerprint, venture, buyer_account_id FROM {{buyer_device_profile}} y
      WHERE buyer_account_id IS NOT NULL)
SELECT b.venture, b.buyer_account_id, count(DISTINCT s.seller_shop_id) AS flagged_shops,
       count(DISTINCT b.device_fingerprint) AS shared_devices
FROM b JOIN s ON b.device_fingerprint = s.device_fingerprint AND b.venture = s.venture
GROUP BY ALL HAVING count(DISTINCT s.seller_shop_id) >= 2
