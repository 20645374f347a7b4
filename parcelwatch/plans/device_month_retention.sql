-- Month-over-month retention of high-risk buyer devices (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
dm AS (
  SELECT DISTINCT c.buyer_device_id AS device, date_trunc('month', l.fulfillment_create_date) AS m
  FROM order_lines l JOIN checkouts c ON c.buyer_account_id = l.buyer_id AND c.order_id = l.order_number, p
  WHERE l.ds = p.snap AND l.venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND l.is_fulfilled = 1
    AND l.payment_method IS NOT NULL AND l.delivery_partner_name = '3PL_PARTNER'
    AND l.shipping_sub_region_name = 'HIGH_RISK_REGION'
    AND l.fulfillment_create_date >= p.as_of - 180 AND l.fulfillment_create_date < p.as_of
    AND c.buyer_device_id IS NOT NULL
),
r AS (
  SELECT a.m, count(*) AS devices_in_month, count(b.device) AS devices_retained
  FROM dm a LEFT JOIN dm b ON a.device = b.device AND b.m = a.m + INTERVAL 1 MONTH
  GROUP BY a.m
)
SELECT strftime(m, '%Y-%m') AS cohort_month, devices_in_month, devices_retained,
       CAST(round(CAST(devices_retained * 100.0 / devices_in_month AS DECIMAL(38, 10)), 2) AS DOUBLE) AS retention_pct,
       CASE WHEN devices_retained * 100.0 / devices_in_month > 40 THEN 'HIGH RETENTION - INVESTIGATE'
            WHEN devices_retained * 100.0 / devices_in_month > 20 THEN 'ABOVE BASELINE' ELSE 'NORMAL' END AS retention_flag,
       strftime(m, '%Y-%m') <> strftime(p.as_of - 1, '%Y-%m') AS is_complete
FROM r, p
