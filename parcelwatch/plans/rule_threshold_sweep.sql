-- Shadow runs over thresholds 0.5, 1, 2 USD and minimum cheap items 2, 5, 10 (DuckDB).
WITH f AS (SELECT * FROM {{order_rule_features}} x),
l AS (
  SELECT DISTINCT order_number, line_item_id, fulfillment_create_date, buyer_id, seller_id, paid_price, exchange_rate,
         tracking_number, shipping_sub_region_name
  FROM order_lines WHERE ds = (SELECT max(ds) FROM order_lines)
),
grid AS (SELECT t, m FROM (VALUES (0.5), (1.0), (2.0)) a(t), (VALUES (2), (5), (10)) b(m)),
cheap AS (
  SELECT l.order_number, g.t, count(CASE WHEN l.paid_price * l.exchange_rate < g.t THEN 1 END) AS n
  FROM l, (SELECT DISTINCT t FROM grid) g GROUP BY ALL
),
j AS (
  SELECT g.t, g.m,
         coalesce(f.average_item_price_usd < g.t AND ch.n > g.m AND f.buyer_type = 'New Buyer' AND f.seller_type IS NOT NULL
                  AND f.seller_type NOT IN ('Flagship', 'Certified') AND f.shipping_region = 'HIGH_RISK_REGION', false) AS b,
         lab.is_abusive = 1 AS a
  FROM f JOIN {{latest_order_labels}} lab ON f.order_number = lab.order_number
  CROSS JOIN grid g JOIN cheap ch ON ch.order_number = f.order_number AND ch.t = g.t
),
c AS (
  SELECT g.t, g.m, count(j.b) AS labelled_orders, count(*) FILTER (WHERE j.b AND j.a) AS true_blocks,
         count(*) FILTER (WHERE j.b AND NOT j.a) AS false_blocks, count(*) FILTER (WHERE NOT j.b AND j.a) AS missed,
         count(*) FILTER (WHERE NOT j.b AND NOT j.a) AS true_passes
  FROM grid g LEFT JOIN j ON g.t = j.t AND g.m = j.m GROUP BY g.t, g.m
)
SELECT CAST(t AS DOUBLE) AS threshold_usd, CAST(m AS INTEGER) AS min_cheap_items, labelled_orders, true_blocks,
       false_blocks, missed, true_passes,
  CAST(round(CAST(true_blocks * 100.0 / nullif(true_blocks + missed, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS recall_pct,
  CAST(round(CAST(false_blocks * 100.0 / nullif(true_blocks + false_blocks, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS false_positive_pct,
  CAST(round(CAST(false_blocks * 100.0 / nullif(false_blocks + true_passes, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS genuine_block_pct
FROM c
