WITH coded AS (
    SELECT * REPLACE (item_code(erp_sku) AS erp_sku, item_code(master_sku) AS master_sku)
    FROM sku_master_sheet
)
SELECT erp_sku,
       if(master_sku = '', erp_sku, master_sku) AS master_sku,
       coalesce(last_value(nullif(product_family, '') IGNORE NULLS) OVER above, '')
           AS product_family,
       coalesce(last_value(nullif(category, '') IGNORE NULLS) OVER above, '') AS category,
       strip(flavor) AS flavor, strip(pack_size) AS pack_size, strip(unit_size) AS unit_size,
       strip(case_pack) AS case_pack, strip(item_status) AS status
FROM coded
WHERE erp_sku <> ''
WINDOW above AS (ORDER BY row_no)
QUALIFY row_number() OVER (PARTITION BY erp_sku ORDER BY row_no) = 1
