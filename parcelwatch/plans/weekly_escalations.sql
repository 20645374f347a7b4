-- Streaks of flagged weeks that include the last full week, with earlier and watched cases (DuckDB).
WITH p AS (
  SELECT as_of, as_of - CAST(isodow(as_of) + 6 AS INTEGER) AS last_week
  FROM (SELECT CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines)
),
s AS (SELECT c.*, p.as_of FROM {{consecutive_week_flags}} c, p WHERE p.last_week BETWEEN c.streak_start AND c.streak_end),
w AS (SELECT venture, seller_id, CAST(unnest(generate_series(streak_start, streak_end, INTERVAL 7 DAY)) AS DATE) AS week FROM s),
e AS (SELECT DISTINCT case_id, seller_id, enforced_at, CAST(enforced_at AS DATE) AS day FROM enforcements),
n AS (SELECT s.venture, s.seller_id, count(DISTINCT case_id) AS prior_cases FROM s JOIN e ON e.seller_id = s.seller_id AND e.day < s.as_of GROUP BY ALL),
c AS (
  SELECT w.venture, w.seller_id, arg_max(e.case_id, (e.enforced_at, e.case_id)) AS watch_case_id
  FROM w JOIN e ON e.seller_id = w.seller_id AND w.week > e.day AND w.week <= e.day + 90, p WHERE e.day < p.as_of GROUP BY ALL
)
SELECT s.venture, s.seller_id, streak_start, weeks AS streak_weeks, max_score,
       CASE WHEN max_score >= 6 THEN 'HIGH CONFIDENCE FRAUD' WHEN max_score >= 4 THEN 'INVESTIGATE' ELSE 'NORMAL' END AS fraud_class,
       coalesce(prior_cases, 0) AS prior_cases, watch_case_id, watch_case_id IS NOT NULL AS accelerated
FROM s LEFT JOIN n ON s.venture = n.venture AND s.seller_id = n.seller_id LEFT JOIN c ON s.venture = c.venture AND s.seller_id = c.seller_id
