SELECT platform, order_date::DATE AS order_day, master_sku, count(*) AS line_count,
       total(quantity) AS quantity, total(gmv_incl_shipping_tax) AS gmv
FROM fact_product
WHERE platform <> 'Temu'
GROUP BY ALL
