-- Runs of anomalous months per sub-region, partner and market, 0.25 USD per parcel (DuckDB).
WITH m AS (
  SELECT t.*, e.excess_packages, e.leakage_usd,
         CAST(substr(t.month, 1, 4) AS INTEGER) * 12 + CAST(substr(t.month, 6, 2) AS INTEGER) AS no
  FROM {{regional_volume_trend}} t JOIN {{leakage_estimate}} e USING (month, delivery_region, delivery_partner_name, venture)
  WHERE volume_flag = 'ANOMALOUS'
),
r AS (SELECT *, no - row_number() OVER (PARTITION BY venture, delivery_region, delivery_partner_name ORDER BY no) AS run FROM m)
SELECT venture, delivery_region, delivery_partner_name, min(month) AS window_start, max(month) AS window_end,
       CAST(count(*) AS INTEGER) AS months, CAST(sum(total_packages) AS BIGINT) AS packages, sum(excess_packages) AS excess_packages,
       max(spike_ratio) AS peak_spike_ratio, sum(leakage_usd) AS leakage_usd
FROM r GROUP BY venture, delivery_region, delivery_partner_name, run
