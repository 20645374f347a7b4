-- Factors of each anomalous volume against the months before the month of (snapshot - 90 days) (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
t AS (SELECT * FROM {{regional_volume_trend}} x),
b AS (
  SELECT venture, delivery_region, delivery_partner_name, avg(total_packages) AS p, avg(total_orders) AS o, avg(unique_buyers) AS b
  FROM t, p WHERE month < strftime(p.as_of - 90, '%Y-%m') GROUP BY ALL
),
l AS (
  SELECT venture, shipping_sub_region_name AS r, strftime(fulfillment_create_date, '%Y-%m') AS month, tracking_number
  FROM order_lines, p
  WHERE ds = p.snap AND is_fulfilled = 1 AND payment_method IS NOT NULL
    AND fulfillment_create_date >= p.as_of - 456 AND fulfillment_create_date < p.as_of
),
g AS (SELECT DISTINCT venture, delivery_region FROM t WHERE volume_flag = 'ANOMALOUS'),
e AS (
  SELECT g.venture, g.delivery_region, l.month, count(DISTINCT l.tracking_number) AS n
  FROM g JOIN l ON l.venture = g.venture AND l.r IS DISTINCT FROM g.delivery_region GROUP BY ALL
),
u AS (SELECT venture, delivery_region, avg(n) AS n FROM e, p WHERE month < strftime(p.as_of - 90, '%Y-%m') GROUP BY ALL)
SELECT a.month, a.delivery_region, a.delivery_partner_name, a.venture, a.total_packages,
       a.total_packages / nullif(b.p, 0) AS volume_ratio, a.unique_buyers / nullif(b.b, 0) AS buyers_ratio,
       (a.total_orders / a.unique_buyers) / nullif(b.o / nullif(b.b, 0), 0) AS orders_per_buyer_ratio,
       (a.total_packages / a.total_orders) / nullif(b.p / nullif(b.o, 0), 0) AS packages_per_order_ratio,
       coalesce(e.n, 0) / nullif(u.n, 0) AS elsewhere_ratio, a.total_packages / nullif(y.total_packages, 0) AS year_ago_ratio
FROM t a LEFT JOIN b USING (venture, delivery_region, delivery_partner_name)
LEFT JOIN e ON e.venture = a.venture AND e.delivery_region = a.delivery_region AND e.month = a.month
LEFT JOIN u ON u.venture = a.venture AND u.delivery_region = a.delivery_region
LEFT JOIN t y ON y.venture = a.venture AND y.delivery_region = a.delivery_region AND y.delivery_partner_name = a.delivery_partner_name
 AND y.month = strftime(strptime(a.month || '-01', '%Y-%m-%d') - INTERVAL 12 MONTH, '%Y-%m')
WHERE a.volume_flag = 'ANOMALOUS'
