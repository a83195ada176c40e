SELECT platform, clean_platform_sku, applied.erp_sku, applied.master_sku,
       ignored.row_no AS ignored_row_no, ignored.erp_sku AS ignored_erp_sku,
       ignored.master_sku AS ignored_master_sku, count(*) AS line_count,
       total(gmv_incl_shipping_tax) AS gmv
FROM sku_mapping AS applied
JOIN mapping_entries AS ignored USING (platform, clean_platform_sku)
JOIN fact_product USING (platform, clean_platform_sku)
WHERE ignored.erp_sku NOT IN ('', applied.erp_sku)
   OR ignored.master_sku NOT IN ('', applied.master_sku)
GROUP BY ALL
