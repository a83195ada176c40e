SELECT row_no,
       coalesce(marketplace(platform), strip(platform)) AS platform,
       coalesce(platform_sku, '') AS platform_sku,
       clean_sku(platform_sku) AS clean_platform_sku,
       coalesce(erp_sku, '') AS erp_sku,
       coalesce(bundle_sku, '') AS bundle_sku,
       coalesce(bundle_name, '') AS bundle_name,
       coalesce(component_erp_sku, '') AS component_erp_sku,
       as_quantity(component_qty) AS component_qty
FROM bundle_mapping_sheet
