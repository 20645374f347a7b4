-- Seller parcel share, rank and cumulative share over the 91 days before the snapshot date (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
s AS (
  SELECT seller_id, count(DISTINCT tracking_number) AS packages
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND payment_method IS NOT NULL
    AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of
  GROUP BY seller_id HAVING count(DISTINCT tracking_number) > 0
)
SELECT seller_id, packages, packages * 100.0 / sum(packages) OVER () AS share_pct,
       CAST(rank() OVER (ORDER BY packages DESC) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY packages DESC, seller_id) AS seller_order,
       sum(packages) OVER (ORDER BY packages DESC, seller_id ROWS UNBOUNDED PRECEDING) * 100.0 / sum(packages) OVER () AS cumulative_share_pct
FROM s
