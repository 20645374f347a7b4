-- Parcels per delivery partner over the 91 days before the snapshot date and their share (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
a AS (
  SELECT delivery_partner_name, count(DISTINCT tracking_number) AS packages
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND payment_method IS NOT NULL
    AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of
  GROUP BY ALL
)
SELECT delivery_partner_name, packages,
       CAST(round(CAST(packages * 100.0 / sum(packages) OVER () AS DECIMAL(38, 10)), 2) AS DOUBLE) AS share_pct
FROM a
