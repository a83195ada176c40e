WITH products AS (
    SELECT platform, master_sku, sku_title, coalesce(flavor, '') AS flavor, pack_size,
           total(gmv_incl_shipping_tax) AS gmv, total(gmv_product) AS gmv_product,
           total(analysis_quantity) AS quantity
    FROM titled_lines
    GROUP BY ALL
)
SELECT platform,
       row_number() OVER (
           PARTITION BY platform ORDER BY gmv DESC, master_sku, sku_title, flavor, pack_size
       )::INTEGER AS rank,
       * EXCLUDE (platform)
FROM products
QUALIFY rank <= 3
