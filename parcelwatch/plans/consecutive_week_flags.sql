-- Runs of at least two consecutive ISO weeks scoring 4 or more per market and seller (DuckDB).
WITH f AS (
  SELECT venture, seller_id, week_start, max(fraud_score) AS score
  FROM {{seller_weekly_monitor}} w WHERE fraud_score >= 4 GROUP BY ALL
),
i AS (
  SELECT *, week_start - CAST(7 * row_number() OVER (PARTITION BY venture, seller_id ORDER BY week_start) AS INTEGER) AS island
  FROM f
)
SELECT venture, seller_id, min(week_start) AS streak_start, max(week_start) AS streak_end,
       CAST(count(*) AS INTEGER) AS weeks, CAST(max(score) AS INTEGER) AS max_score
FROM i GROUP BY venture, seller_id, island HAVING count(*) >= 2
