-- Share of each anomalous volume from sellers with over 2 parcels per order and at most 1.2 items per parcel (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
g AS (SELECT * FROM {{regional_volume_trend}} t WHERE volume_flag = 'ANOMALOUS'),
l AS (
  SELECT g.month, g.delivery_region, g.delivery_partner_name, g.venture, o.seller_id, o.tracking_number, o.order_number, o.line_item_id
  FROM order_lines o, p, g
  WHERE o.ds = p.snap AND o.is_fulfilled = 1 AND o.payment_method IS NOT NULL
    AND o.fulfillment_create_date >= p.as_of - 456 AND o.fulfillment_create_date < p.as_of
    AND strftime(o.fulfillment_create_date, '%Y-%m') = g.month AND o.shipping_sub_region_name = g.delivery_region
    AND o.delivery_partner_name = g.delivery_partner_name AND o.venture = g.venture
),
s AS (
  SELECT month, delivery_region, delivery_partner_name, venture, seller_id FROM l GROUP BY ALL
  HAVING round(CAST(count(DISTINCT tracking_number) * 1.0 / count(DISTINCT order_number) AS DECIMAL(38, 10)), 2) > 2
     AND round(CAST(count(DISTINCT line_item_id) * 1.0 / nullif(count(DISTINCT tracking_number), 0) AS DECIMAL(38, 10)), 2) <= 1.2
),
c AS (
  SELECT month, delivery_region, delivery_partner_name, venture, count(DISTINCT seller_id) AS n, count(DISTINCT tracking_number) AS k
  FROM l SEMI JOIN s USING (month, delivery_region, delivery_partner_name, venture, seller_id) GROUP BY ALL
)
SELECT month, delivery_region, delivery_partner_name, venture, total_packages AS packages, unique_sellers AS sellers,
       coalesce(n, 0) AS split_sellers, coalesce(k, 0) AS split_packages, coalesce(k, 0) * 100.0 / total_packages AS split_share_pct
FROM g LEFT JOIN c USING (month, delivery_region, delivery_partner_name, venture)
