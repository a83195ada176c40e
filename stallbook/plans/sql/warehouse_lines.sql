WITH items AS (
    SELECT *
    FROM (SELECT source_path, row_no, strip(warehouse_order_id) AS warehouse_order_id,
                 item_code(erp_sku) AS erp_sku, as_quantity(quantity) AS quantity
          FROM warehouse_products)
    WHERE erp_sku <> ''
    QUALIFY row_number()
        OVER (PARTITION BY warehouse_order_id, erp_sku ORDER BY source_path, row_no) = 1
)
SELECT order_reference_no, warehouse_order_id, coalesce(erp_sku, '') AS erp_sku, quantity
FROM warehouse_links
LEFT JOIN items USING (warehouse_order_id)
