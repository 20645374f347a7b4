-- Devices with more than 50 shops plus buyers in the link window of the snapshot week's Monday (DuckDB).
WITH s AS (SELECT device_fingerprint, venture, count(DISTINCT seller_shop_id) AS shops FROM {{seller_device_set}} x GROUP BY ALL),
b AS (SELECT device_fingerprint, venture, count(DISTINCT buyer_account_id) AS buyers FROM {{buyer_device_profile}} y GROUP BY ALL),
u AS (
  SELECT device_fingerprint, venture, shops, 0 AS buyers FROM s
  UNION ALL SELECT device_fingerprint, venture, 0, buyers FROM b
)
SELECT device_fingerprint, venture, sum(shops) AS shops, sum(buyers) AS buyers, sum(shops) * sum(buyers) AS pairs
FROM u GROUP BY device_fingerprint, venture HAVING sum(shops) + sum(buyers) > 50
