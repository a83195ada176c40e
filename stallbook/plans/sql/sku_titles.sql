SELECT coalesce(master_sku, '') AS master_sku, coalesce(flavor, '') AS flavor,
       coalesce(pack_size, '') AS pack_size, sku_title, count(*) AS line_count
FROM titled_lines
GROUP BY ALL
