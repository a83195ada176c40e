-- The rows of the order bridge, with the order information row that each came from.
WITH batches AS (
    SELECT * REPLACE (coalesce(batch_no, '') AS batch_no)
    FROM temu_order_batches
    QUALIFY row_number() OVER (PARTITION BY order_id, batch_no ORDER BY source_path, row_no) = 1
), trail AS (
    SELECT order_id, batch_no, coalesce(warehouse_order_id, '') AS warehouse_order_id,
           coalesce(erp_sku, '') AS erp_sku, quantity, state, order_date, source_path, row_no
    FROM batches
    LEFT JOIN warehouse_lines ON order_reference_no = batch_no
)
SELECT *
FROM trail
WHERE erp_sku <> '' OR order_id NOT IN (SELECT order_id FROM trail WHERE erp_sku <> '')
