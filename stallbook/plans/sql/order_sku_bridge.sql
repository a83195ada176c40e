SELECT * EXCLUDE (source_path, row_no)
FROM traced_orders
