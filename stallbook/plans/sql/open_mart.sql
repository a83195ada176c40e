WITH loaded AS (
    SELECT 'fact_order' AS table_name, count(*) AS row_count, max(month) AS last_month
    FROM fact_order
    UNION ALL SELECT 'fact_product', count(*), max(month) FROM fact_product
    UNION ALL SELECT 'product_expanded', count(*), max(month) FROM product_expanded
    UNION ALL SELECT 'target_table', count(*), max(month) FROM target_table
    UNION ALL SELECT 'bundle_mapping', count(*), NULL FROM bundle_mapping
    UNION ALL SELECT 'unit_economics', 0, NULL
)
SELECT unnest([1, 2]) AS opening, table_name, unnest([true, false]) AS built, row_count, last_month
FROM loaded
