-- Parcels in the full weeks after each enforcement (up to 8) against the mean of the 8 before, 0.25 USD each (DuckDB).
WITH p AS (SELECT CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
c AS (
  SELECT case_id, seller_id, coalesce(sum(packages) FILTER ("offset" < 0), 0) AS b, coalesce(sum(packages) FILTER ("offset" >= 0), 0) AS a,
         count(*) FILTER ("offset" < 0) AS wb, count(*) FILTER ("offset" >= 0) AS wa
  FROM {{enforcement_volume_effect}} v, p WHERE week_start + 7 <= p.as_of GROUP BY case_id, seller_id
)
SELECT case_id, seller_id, CAST(b AS BIGINT) AS packages_before, CAST(a AS BIGINT) AS packages_after, wa AS weeks_after,
       b / nullif(wb, 0) AS avg_weekly_before, a / nullif(wa, 0) AS avg_weekly_after,
       greatest(0, b / nullif(wb, 0) * wa - a) AS parcels_avoided, greatest(0, b / nullif(wb, 0) * wa - a) * 0.25 AS commission_saved_usd
FROM c
