-- Parcels per day over the 91 days before the snapshot date and the 3PL share (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines)
SELECT CAST(fulfillment_create_date AS DATE) AS day, count(DISTINCT tracking_number) AS total_packages,
       count(DISTINCT CASE WHEN delivery_partner_name = '3PL_PARTNER' THEN tracking_number END) AS partner_packages,
       CAST(round(CAST(count(DISTINCT CASE WHEN delivery_partner_name = '3PL_PARTNER' THEN tracking_number END) * 100.0
             / nullif(count(DISTINCT tracking_number), 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS partner_share_pct
FROM order_lines, p
WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
  AND payment_method IS NOT NULL
  AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of
GROUP BY ALL
