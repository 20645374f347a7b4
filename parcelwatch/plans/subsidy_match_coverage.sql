-- Share of in-scope base lines with a subsidy row of the newest subsidy snapshot (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
l AS (
  SELECT DISTINCT venture, strftime(fulfillment_create_date, '%Y-%m') AS month, order_number, line_item_id
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND payment_method IS NOT NULL AND category_level2_name IS NOT NULL
    AND category_level2_name NOT IN ('Packaging Material', 'Logistics Services', 'Platform Services', 'Seller Tools')
    AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of
),
s AS (
  SELECT order_number, line_item_id, count(*) AS n
  FROM (SELECT DISTINCT * FROM subsidies WHERE ds = (SELECT max(ds) FROM subsidies)) GROUP BY ALL
)
SELECT venture, month, count(DISTINCT l.line_item_id) AS lines,
       count(DISTINCT CASE WHEN s.n >= 1 THEN l.line_item_id END) AS lines_with_subsidy,
       count(DISTINCT CASE WHEN s.n > 1 THEN l.line_item_id END) AS lines_with_two_subsidies,
       CAST(round(CAST(count(DISTINCT CASE WHEN s.n >= 1 THEN l.line_item_id END) * 100.0
             / count(DISTINCT l.line_item_id) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS coverage_pct
FROM l LEFT JOIN s ON l.order_number = s.order_number AND l.line_item_id = s.line_item_id
GROUP BY venture, month
