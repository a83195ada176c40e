SELECT order_id,
       coalesce(first(state ORDER BY source_path, row_no) FILTER (state <> ''), '') AS state,
       min(order_date) AS order_date
FROM traced_orders
GROUP BY order_id
