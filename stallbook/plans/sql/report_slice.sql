SELECT fact, platform, order_date::DATE AS order_day, count(*) AS row_count,
       total(gmv_incl_shipping_tax) AS gmv
FROM (SELECT 'fact_order' AS fact, * FROM fact_order
      UNION ALL BY NAME SELECT 'fact_product' AS fact, * FROM fact_product
      UNION ALL BY NAME SELECT 'product_expanded' AS fact, * FROM product_expanded)
WHERE platform IN ('Amazon', 'Temu')
  AND coalesce(order_date::DATE BETWEEN DATE '2025-11-01' AND DATE '2025-12-31', true)
GROUP BY ALL
