-- Weekly parcels of each enforced seller, 8 weeks before and after enforcement (DuckDB).
WITH c AS (SELECT DISTINCT case_id, seller_id, CAST(enforced_at AS DATE) AS start FROM enforcements),
g AS (SELECT case_id, seller_id, start, CAST(o AS INTEGER) AS "offset" FROM c, range(-8, 8) t(o)),
l AS (
  SELECT DISTINCT seller_id, CAST(fulfillment_create_date AS DATE) AS day, tracking_number
  FROM order_lines WHERE ds = (SELECT max(ds) FROM order_lines) AND is_fulfilled = 1
)
SELECT g.case_id, g.seller_id, g."offset", CAST(g.start + 7 * g."offset" AS DATE) AS week_start,
       count(DISTINCT l.tracking_number) AS packages
FROM g LEFT JOIN l ON l.seller_id = g.seller_id AND l.day >= g.start + 7 * g."offset" AND l.day < g.start + 7 * g."offset" + 7
GROUP BY ALL
