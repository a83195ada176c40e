SELECT 'fact_product' AS table_name, count(*) AS row_count, total(gmv_incl_shipping_tax) AS gmv,
       total(quantity) AS quantity, count(DISTINCT order_id) AS orders
FROM fact_product
UNION ALL
SELECT 'fact_order', count(*), total(gmv_incl_shipping_tax), total(quantity),
       count(DISTINCT order_id)
FROM fact_order
UNION ALL
SELECT 'product_expanded', count(*), total(gmv_incl_shipping_tax), total(quantity),
       count(DISTINCT order_id)
FROM product_expanded
UNION ALL SELECT 'sku_master', count(*), NULL, NULL, NULL FROM sku_master
UNION ALL SELECT 'sku_mapping', count(*), NULL, NULL, NULL FROM sku_mapping
UNION ALL SELECT 'bundle_mapping', count(*), NULL, NULL, NULL FROM bundle_mapping
UNION ALL SELECT 'target_table', count(*), NULL, NULL, NULL FROM target_table
UNION ALL SELECT 'unmatched_sku', count(*), NULL, NULL, NULL FROM unmatched_sku
UNION ALL SELECT 'source_notes', count(*), NULL, NULL, NULL FROM source_files
