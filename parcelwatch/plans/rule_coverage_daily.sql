-- Daily rule coverage from the decision log, decisions logged twice counted once (DuckDB).
WITH d AS (SELECT DISTINCT ON (decision_id) * FROM rule_decisions)
SELECT CAST(decided_at AS DATE) AS decision_day, count(DISTINCT order_number) AS orders_blocked,
       count(DISTINCT buyer_id) AS buyers_affected, sum(packages) AS packages_blocked,
       sum(packages) * 0.25 AS estimated_saving_usd, count(reversed_at) AS reversed_blocks,
       CAST(round(CAST(count(reversed_at) * 100.0 / count(*) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS false_positive_pct
FROM d WHERE blocked GROUP BY ALL
