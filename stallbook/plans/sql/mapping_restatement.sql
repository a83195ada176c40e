WITH compared AS (
    SELECT platform, clean_platform_sku, gmv_incl_shipping_tax,
           strip(line.erp_sku) AS old_erp_sku, mapping.master_sku AS mapped_product,
           coalesce(nullif(old_erp_sku, ''), mapping.erp_sku) AS new_erp_sku
    FROM (SELECT * FROM direct_lines UNION ALL BY NAME SELECT * FROM temu_shares) AS line
    JOIN sku_mapping AS mapping USING (platform, clean_platform_sku)
)
SELECT platform, clean_platform_sku, old_erp_sku,
       coalesce(old_item.master_sku, old_erp_sku) AS old_master_sku, new_erp_sku,
       coalesce(nullif(mapped_product, ''), new_item.master_sku, new_erp_sku) AS new_master_sku,
       count(*) AS line_count, total(gmv_incl_shipping_tax) AS gmv
FROM compared
LEFT JOIN sku_master AS old_item ON old_item.erp_sku = old_erp_sku
LEFT JOIN sku_master AS new_item ON new_item.erp_sku = new_erp_sku
WHERE old_erp_sku <> new_erp_sku OR old_master_sku <> new_master_sku
GROUP BY ALL
