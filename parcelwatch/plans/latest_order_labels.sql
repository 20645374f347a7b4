-- One analyst label per order: newest wins, an abusive label wins a tie (DuckDB).
SELECT order_number,
       arg_max(is_abusive, (labeled_at, is_abusive, label_source)) AS is_abusive,
       arg_max(label_source, (labeled_at, is_abusive, label_source)) AS label_source,
       max(labeled_at) AS labeled_at, count(*) AS label_count, min(is_abusive) <> max(is_abusive) AS conflicting
FROM order_labels GROUP BY order_number
