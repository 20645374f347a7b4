-- The rule with default parameters on labelled orders: confusion counts and rates (DuckDB).
WITH j AS (
  SELECT d.block_shipping_discount AS b, lab.is_abusive = 1 AS a
  FROM {{discount_rule_decisions}} d JOIN {{latest_order_labels}} lab ON d.order_number = lab.order_number
),
c AS (
  SELECT count(*) AS labelled_orders, count(*) FILTER (WHERE b AND a) AS true_blocks,
         count(*) FILTER (WHERE b AND NOT a) AS false_blocks, count(*) FILTER (WHERE NOT b AND a) AS missed,
         count(*) FILTER (WHERE NOT b AND NOT a) AS true_passes
  FROM j
)
SELECT *,
  CAST(round(CAST(true_blocks * 100.0 / nullif(true_blocks + missed, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS recall_pct,
  CAST(round(CAST(false_blocks * 100.0 / nullif(true_blocks + false_blocks, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS false_positive_pct,
  CAST(round(CAST(false_blocks * 100.0 / nullif(false_blocks + true_passes, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS genuine_block_pct
FROM c
