-- Recurrence of a flagged ISO week within 90 days after each enforcement (DuckDB).
WITH p AS (SELECT CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
c AS (SELECT DISTINCT case_id, seller_id, CAST(enforced_at AS DATE) AS watch_start FROM enforcements),
f AS (SELECT DISTINCT seller_id, week_start FROM {{seller_weekly_monitor}} w WHERE fraud_score >= 4)
SELECT c.case_id, c.seller_id, c.watch_start, CAST(c.watch_start + 90 AS DATE) AS watch_end,
       min(f.week_start) IS NOT NULL AS recurred, min(f.week_start) AS first_recurrence,
       max(c.watch_start + 90 > p.as_of) AS watch_open
FROM c LEFT JOIN f ON f.seller_id = c.seller_id AND f.week_start > c.watch_start AND f.week_start <= c.watch_start + 90, p
GROUP BY c.case_id, c.seller_id, c.watch_start
