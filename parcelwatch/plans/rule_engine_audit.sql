-- The engine's newest decision per order against the discount rule, from the first logged day on (DuckDB).
WITH g AS (SELECT * FROM {{rule_decision_log_clean}} x),
n AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY decided_at DESC, decision_id DESC) = 1),
o AS (
  SELECT CAST(d.order_ts AS DATE) AS order_day, n.rule_version, d.block_shipping_discount AS r, n.blocked AS e
  FROM {{discount_rule_decisions}} d LEFT JOIN n ON d.order_number = n.order_number
  WHERE CAST(d.order_ts AS DATE) >= (SELECT min(decision_day) FROM g)
)
SELECT order_day, rule_version, count(*) AS orders, count(*) FILTER (r = e) AS agreed, count(*) FILTER (e AND NOT r) AS engine_only,
       count(*) FILTER (r AND NOT e) AS rule_only, count(*) FILTER (e IS NULL) AS undecided,
       count(*) FILTER (r <> e) * 100.0 / nullif(count(e), 0) AS mismatch_pct
FROM o GROUP BY ALL
