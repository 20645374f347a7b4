-- Sellers whose last flagged ISO week ended 30 quiet days before the snapshot date or earlier (DuckDB).
WITH p AS (SELECT CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
l AS (SELECT seller_id, max(week_start) AS last_flagged_week FROM {{seller_weekly_monitor}} w WHERE fraud_score >= 4 GROUP BY ALL)
SELECT seller_id, last_flagged_week, CAST(last_flagged_week + 37 AS DATE) AS clear_on,
       last_flagged_week + 37 <= p.as_of AS cleared
FROM l, p
