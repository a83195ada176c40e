WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY platform, source_path) AS file_lines,
           min(source_path) OVER (
               PARTITION BY platform, order_id, order_date, platform_sku, erp_sku, quantity,
                            gmv_incl_shipping_tax
           ) AS first_path
    FROM fact_product
)
SELECT platform, source_path, first_path, count(*) AS repeated_lines,
       count(DISTINCT order_id) AS repeated_orders, total(gmv_incl_shipping_tax) AS repeated_gmv,
       count(*) / min(file_lines) AS file_share
FROM placed
WHERE source_path <> first_path
GROUP BY platform, source_path, first_path
