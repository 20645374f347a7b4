-- The rule decision log with decisions logged twice collapsed (DuckDB).
SELECT DISTINCT ON (decision_id) decision_id, order_number, buyer_id, seller_id, decided_at,
       CAST(decided_at AS DATE) AS decision_day, rule_version, blocked, packages, reversed_at IS NOT NULL AS reversed,
       reversed_at
FROM rule_decisions
