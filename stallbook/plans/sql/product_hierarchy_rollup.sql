SELECT CASE grouping(category, product_family, master_sku)
           WHEN 0 THEN 'sku' WHEN 1 THEN 'family' WHEN 3 THEN 'category' ELSE 'total' END AS level,
       category, product_family, master_sku, total(gmv_incl_shipping_tax) AS gmv,
       sum(if(platform = 'Amazon', gmv_incl_shipping_tax, 0))::DECIMAL(28, 6) AS amazon_gmv,
       sum(if(platform = 'TikTok', gmv_incl_shipping_tax, 0))::DECIMAL(28, 6) AS tiktok_gmv,
       sum(if(platform = 'Temu', gmv_incl_shipping_tax, 0))::DECIMAL(28, 6) AS temu_gmv,
       count(DISTINCT order_id) AS orders
FROM fact_product
GROUP BY ROLLUP (category, product_family, master_sku)
HAVING count(*) > 0
