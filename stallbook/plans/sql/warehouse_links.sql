SELECT DISTINCT strip(order_reference_no) AS order_reference_no,
                strip(warehouse_order_id) AS warehouse_order_id
FROM warehouse_orders
WHERE strip(order_reference_no) <> '' AND strip(warehouse_order_id) <> ''
