-- Parcels whose items all cost less than each threshold, per market, 0.25 USD per parcel (DuckDB).
WITH p AS (SELECT max(ds) AS snap, CAST(strptime(max(ds), '%Y%m%d') AS DATE) AS as_of FROM order_lines),
l AS (
  SELECT venture, order_number, tracking_number, seller_id, paid_price * exchange_rate AS price
  FROM order_lines, p
  WHERE ds = p.snap AND venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
    AND payment_method IS NOT NULL AND tracking_number IS NOT NULL AND delivery_partner_name = '3PL_PARTNER'
    AND fulfillment_create_date >= p.as_of - 120 AND fulfillment_create_date < p.as_of
),
t AS (SELECT unnest([0.1, 0.25, 0.5, 1.0, 2.0, 5.0])::DOUBLE AS threshold_usd),
k AS (
  SELECT venture, order_number, tracking_number, threshold_usd, bool_and(coalesce(price < threshold_usd, false)) AS lost
  FROM l, t GROUP BY ALL
),
s AS (
  SELECT k.venture, k.threshold_usd, count(DISTINCT l.seller_id) AS sellers_affected
  FROM k JOIN l USING (venture, order_number, tracking_number) WHERE lost GROUP BY ALL
)
SELECT k.venture, k.threshold_usd, count(*) AS packages, count(*) FILTER (lost) AS packages_lost,
       count(*) FILTER (lost) * 100.0 / count(*) AS lost_pct, count(*) FILTER (lost) * 0.25 AS commission_saved_usd,
       coalesce(any_value(s.sellers_affected), 0) AS sellers_affected
FROM k LEFT JOIN s ON k.venture = s.venture AND k.threshold_usd = s.threshold_usd GROUP BY k.venture, k.threshold_usd
