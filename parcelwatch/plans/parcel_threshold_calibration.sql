-- Quantiles of weight, largest side and item price on labelled orders, per market and category (DuckDB).
WITH l AS (
  SELECT DISTINCT o.venture, o.category_level2_name, b.is_abusive = 1 AS abusive, o.order_number, o.tracking_number, o.line_item_id,
         o.paid_price * o.exchange_rate AS price
  FROM order_lines o JOIN {{latest_order_labels}} b ON o.order_number = b.order_number
  WHERE o.ds = (SELECT max(ds) FROM order_lines) AND o.venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND o.is_fulfilled = 1
),
k AS (
  SELECT DISTINCT l.venture, category_level2_name, abusive, l.order_number, l.tracking_number, x.package_weight_kg AS w, x.max_package_dimension_cm AS d
  FROM l JOIN {{parcel_max_dimension}} x
    ON l.venture = x.venture AND l.order_number = x.order_reference_number AND l.tracking_number = x.tracking_number
),
n AS (SELECT venture, category_level2_name, abusive, count(DISTINCT tracking_number) AS packages FROM l GROUP BY ALL),
q AS (
  SELECT venture, category_level2_name, abusive, quantile_cont(w, 0.05) AS w5, quantile_cont(w, 0.5) AS w50, quantile_cont(w, 0.95) AS w95,
         quantile_cont(d::DOUBLE, 0.05) AS d5, quantile_cont(d::DOUBLE, 0.5) AS d50, quantile_cont(d::DOUBLE, 0.95) AS d95
  FROM k GROUP BY ALL
),
r AS (
  SELECT venture, category_level2_name, abusive, quantile_cont(price, 0.05) AS p5, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.95) AS p95
  FROM (SELECT DISTINCT venture, category_level2_name, abusive, line_item_id, price FROM l) GROUP BY ALL
)
SELECT n.venture, n.category_level2_name, n.abusive, packages, w5 AS weight_kg_p5, w50 AS weight_kg_p50, w95 AS weight_kg_p95,
       d5 AS dimension_cm_p5, d50 AS dimension_cm_p50, d95 AS dimension_cm_p95, p5 AS price_usd_p5, p50 AS price_usd_p50, p95 AS price_usd_p95
FROM n LEFT JOIN q ON n.venture = q.venture AND n.abusive = q.abusive AND n.category_level2_name IS NOT DISTINCT FROM q.category_level2_name
LEFT JOIN r ON n.venture = r.venture AND n.abusive = r.abusive AND n.category_level2_name IS NOT DISTINCT FROM r.category_level2_name
