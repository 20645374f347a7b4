-- Validated distinct lines of the newest snapshot with the in-scope flag (DuckDB).
WITH good AS (
  SELECT DISTINCT * FROM order_lines
  WHERE ds = (SELECT max(ds) FROM order_lines)
    AND line_item_id IS NOT NULL AND order_number IS NOT NULL AND seller_id IS NOT NULL AND buyer_id IS NOT NULL
    AND venture IS NOT NULL AND fulfillment_create_date IS NOT NULL
    AND exchange_rate IS NOT NULL AND exchange_rate > 0 AND NOT coalesce(paid_price < 0, false)
)
SELECT line_item_id, order_number, tracking_number, venture, seller_id, buyer_id, fulfillment_create_date, paid_price,
       exchange_rate,
       coalesce(venture IN ('MARKET_CODE_1', 'MARKET_CODE_2', 'MARKET_CODE_3') AND is_fulfilled = 1
                AND payment_method IS NOT NULL, false) AS in_scope
FROM good
