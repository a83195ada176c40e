SELECT *, row_number() OVER (
           ORDER BY platform, row_count DESC, platform_sku, clean_platform_sku, source_file
       ) AS list_position
FROM (SELECT platform, platform_sku, clean_platform_sku, source_file, count(*) AS row_count
      FROM fact_product
      WHERE erp_sku = ''
      GROUP BY ALL)
