-- Monthly parcels per USD item-price bucket of the high-risk 3PL flow (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
l AS (
  SELECT strftime(fulfillment_create_date, '%Y-%m') AS month, shipping_sub_region_name AS delivery_region,
         tracking_number, order_number, seller_id, paid_price * exchange_rate AS price,
         CASE WHEN paid_price * exchange_rate < 0.10 THEN 1 WHEN paid_price * exchange_rate < 0.25 THEN 2
              WHEN paid_price * exchange_rate < 0.50 THEN 3 WHEN paid_price * exchange_rate < 1.00 THEN 4
              WHEN paid_price * exchange_rate < 2.00 THEN 5 WHEN paid_price * exchange_rate < 5.00 THEN 6
              ELSE 7 END AS bucket_no
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND payment_method IS NOT NULL AND delivery_partner_name = '3PL_PARTNER'
    AND shipping_sub_region_name = 'HIGH_RISK_REGION'
    AND fulfillment_create_date >= p.as_of - 456 AND fulfillment_create_date < p.as_of
),
a AS (
  SELECT month, delivery_region, bucket_no, count(DISTINCT tracking_number) AS package_count,
         count(DISTINCT order_number) AS order_count, count(DISTINCT seller_id) AS seller_count,
         CAST(round(CAST(avg(CAST(price AS DECIMAL(28, 10))) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS avg_item_price_usd
  FROM l GROUP BY ALL
)
SELECT month, delivery_region, CAST(bucket_no AS INTEGER) AS bucket_no,
       ['Bucket 1: Below 0.10 USD', 'Bucket 2: 0.10 to 0.25 USD', 'Bucket 3: 0.25 to 0.50 USD',
        'Bucket 4: 0.50 to 1.00 USD', 'Bucket 5: 1.00 to 2.00 USD', 'Bucket 6: 2.00 to 5.00 USD',
        'Bucket 7: Above 5.00 USD'][bucket_no] AS price_bucket,
       package_count, order_count, seller_count, avg_item_price_usd,
       CAST(round(CAST(package_count * 100.0 / sum(package_count) OVER (PARTITION BY month, delivery_region) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pct_of_total_packages
FROM a
