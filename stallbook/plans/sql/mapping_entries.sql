-- Every row of the mapping sheet, cleaned.
SELECT row_no,
       coalesce(marketplace(platform), strip(platform)) AS platform,
       coalesce(platform_sku, '') AS platform_sku,
       coalesce(nullif(clean_sku(clean_platform_sku), ''), clean_sku(platform_sku))
           AS clean_platform_sku,
       strip(erp_sku) AS erp_sku, strip(master_sku) AS master_sku, coalesce(notes, '') AS notes
FROM sku_mapping_sheet
