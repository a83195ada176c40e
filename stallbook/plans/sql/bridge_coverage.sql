WITH traced AS (
    SELECT order_id,
           CASE WHEN bool_or(erp_sku <> '') THEN 'resolved'
                WHEN bool_or(warehouse_order_id <> '') THEN 'no_items'
                WHEN bool_or(batch_no <> '') THEN 'no_warehouse_order'
                ELSE 'no_batch' END AS stage
    FROM order_sku_bridge
    GROUP BY order_id
)
SELECT order_id, coalesce(stage, 'no_order_info') AS stage, count(source_path) AS statement_count,
       total(gmv_incl_shipping_tax) AS gmv
FROM traced
FULL JOIN temu_net_settlement USING (order_id)
GROUP BY ALL
