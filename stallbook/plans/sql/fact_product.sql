WITH coded AS (
    SELECT line.* EXCLUDE (erp_sku), mapping.master_sku AS mapped_product,
           coalesce(nullif(strip(line.erp_sku), ''), mapping.erp_sku, '') AS erp_sku
    FROM (SELECT * FROM direct_lines UNION ALL BY NAME SELECT * FROM temu_shares) AS line
    LEFT JOIN sku_mapping AS mapping USING (platform, clean_platform_sku)
)
SELECT platform, order_id, order_date, state, platform_sku, clean_platform_sku, erp_sku,
       coalesce(nullif(mapped_product, ''), master_sku, erp_sku) AS master_sku,
       coalesce(product_family, '') AS product_family, coalesce(category, '') AS category,
       coalesce(flavor, '') AS flavor, coalesce(pack_size, '') AS pack_size,
       quantity, gmv_product, shipping_revenue, gmv_incl_shipping_tax, platform_discount,
       seller_discount, settlement_status, source_file, month_of(order_date) AS month,
       source_path, row_no
FROM coded
LEFT JOIN sku_master USING (erp_sku)
