SELECT * EXCLUDE (row_no)
FROM mapping_entries
QUALIFY row_number() OVER (PARTITION BY platform, clean_platform_sku ORDER BY row_no) = 1
