SELECT platform, if(erp_sku = '', clean_platform_sku, erp_sku) AS unknown_sku,
       count(*) AS line_count, count(DISTINCT order_id) AS orders,
       total(gmv_incl_shipping_tax) AS gmv, min(order_date) AS first_sold,
       max(order_date) AS last_sold
FROM fact_product
WHERE erp_sku NOT IN (SELECT erp_sku FROM sku_master)
GROUP BY ALL
