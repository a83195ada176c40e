-- The expanded fact, with a number that tells which rows came from the same line.
WITH expanded AS (
    SELECT line.*, bundle_sku, bundle_name, component_erp_sku, component_qty,
           coalesce(component_erp_sku <> '', false) AS is_bundle,
           if(is_bundle, component_erp_sku, erp_sku) AS analysis_erp_sku,
           (quantity * coalesce(component_qty, 1))::DECIMAL(28, 6) AS analysis_quantity
    FROM (SELECT *, row_number() OVER () AS line_no FROM fact_product) AS line
    LEFT JOIN bundle_mapping USING (platform, clean_platform_sku, erp_sku)
)
SELECT expanded.* REPLACE (
           item.master_sku AS master_sku, item.product_family AS product_family,
           item.category AS category, item.flavor AS flavor, item.pack_size AS pack_size),
       unit_size, case_pack
FROM expanded
LEFT JOIN sku_master AS item ON item.erp_sku = analysis_erp_sku
