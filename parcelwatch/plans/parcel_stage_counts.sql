-- Parcels and lines per market, month and processing stage of the base dataset's lines (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines)
SELECT venture, strftime(fulfillment_create_date, '%Y-%m') AS month,
       CASE WHEN ready_to_ship_date IS NULL THEN 'Pre-RTS' WHEN delivery_date IS NULL THEN 'Post-RTS Pre-Delivery'
            ELSE 'Delivered' END AS stage,
       count(DISTINCT tracking_number) AS packages, count(DISTINCT line_item_id) AS lines
FROM order_lines, p
WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
  AND payment_method IS NOT NULL AND category_level2_name IS NOT NULL
  AND category_level2_name NOT IN ('Packaging Material', 'Logistics Services', 'Platform Services', 'Seller Tools')
  AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of
GROUP BY ALL
