WITH shipped AS (
    SELECT order_id, erp_sku, total(quantity) AS quantity
    FROM order_sku_bridge
    WHERE erp_sku <> ''
    GROUP BY ALL
)
SELECT source_path, order_id, platform_sku, clean_platform_sku, erp_sku, shipped.quantity,
       'warehouse' AS origin
FROM temu_net_settlement
JOIN shipped USING (order_id)
UNION ALL
SELECT source_path, order_id, platform_sku, clean_platform_sku, coalesce(erp_sku, ''),
       total(quantity), 'statement'
FROM temu_lines
LEFT JOIN sku_master ON erp_sku = clean_platform_sku
WHERE order_id NOT IN (SELECT order_id FROM shipped)
GROUP BY ALL
