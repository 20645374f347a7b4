-- Two or more sellers scoring 4 or more with the same signals in one sub-region and month (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
c AS (
  SELECT venture, seller_id, shop_account_name, strftime(fulfillment_create_date, '%Y-%m') AS month, shipping_sub_region_name AS r,
         count(DISTINCT line_item_id) AS n
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1 AND payment_method IS NOT NULL
    AND fulfillment_create_date >= p.as_of - 91 AND fulfillment_create_date < p.as_of AND shipping_sub_region_name IS NOT NULL
  GROUP BY ALL
),
d AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY venture, seller_id, shop_account_name, month ORDER BY n DESC, r) = 1),
s AS (
  SELECT f.*, d.r AS main_region,
         concat(flag_split_packaging, flag_no_consolidation, flag_low_weight, flag_small_dimension, flag_below_arbitrage,
                flag_high_partner_share, flag_high_packages_per_courier, flag_geographic_concentration) AS signal_pattern
  FROM {{seller_fraud_scores}} f LEFT JOIN d
    ON f.venture = d.venture AND f.seller_id = d.seller_id AND f.month = d.month AND f.shop_account_name IS NOT DISTINCT FROM d.shop_account_name
),
w AS (SELECT venture, month, main_region, sum(total_packages) AS whole FROM s GROUP BY ALL)
SELECT s.venture, s.month, s.main_region, signal_pattern, count(DISTINCT seller_id) AS sellers, list_sort(list(DISTINCT seller_id)) AS seller_ids,
       CAST(sum(total_packages) AS BIGINT) AS packages, sum(total_packages) * 100.0 / any_value(whole) AS volume_share_pct
FROM s JOIN w ON s.venture = w.venture AND s.month = w.month AND s.main_region IS NOT DISTINCT FROM w.main_region
WHERE fraud_score >= 4 GROUP BY ALL HAVING count(DISTINCT seller_id) >= 2
