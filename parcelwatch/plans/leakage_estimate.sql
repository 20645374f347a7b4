-- Commission on parcels above the regional baseline, 0.25 USD per parcel, no shortfall given (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
v AS (
  SELECT strftime(fulfillment_create_date, '%Y-%m') AS month, shipping_sub_region_name AS delivery_region,
         delivery_partner_name, venture, count(DISTINCT tracking_number) AS total_packages
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND payment_method IS NOT NULL
    AND fulfillment_create_date >= p.as_of - 456 AND fulfillment_create_date < p.as_of
  GROUP BY ALL
),
b AS (
  SELECT delivery_region, delivery_partner_name, venture,
         CAST(round(CAST(avg(total_packages) AS DECIMAL(38, 10)), 0) AS DOUBLE) AS baseline_avg_packages
  FROM v, p WHERE month < strftime(p.as_of - 90, '%Y-%m') GROUP BY ALL
)
SELECT v.month, v.delivery_region, v.delivery_partner_name, v.venture, total_packages, baseline_avg_packages,
       CASE WHEN baseline_avg_packages IS NOT NULL THEN greatest(0.0, total_packages - baseline_avg_packages) END AS excess_packages,
       CASE WHEN baseline_avg_packages IS NOT NULL THEN greatest(0.0, total_packages - baseline_avg_packages) * 0.25 END AS leakage_usd,
       CAST(NULL AS DOUBLE) AS share_of_shortfall_pct
FROM v LEFT JOIN b
  ON v.delivery_region = b.delivery_region AND v.delivery_partner_name = b.delivery_partner_name AND v.venture = b.venture
