WITH sources AS (
    SELECT platform, order_id, sum(gmv_incl_shipping_tax) AS source
    FROM (SELECT * FROM direct_lines
          UNION ALL BY NAME SELECT 'Temu' AS platform, * FROM temu_net_settlement)
    GROUP BY ALL
), products AS (
    SELECT platform, order_id, sum(gmv_incl_shipping_tax) AS product FROM fact_product GROUP BY ALL
), expansions AS (
    SELECT platform, order_id, sum(gmv_incl_shipping_tax) AS expanded
    FROM product_expanded
    GROUP BY ALL
)
SELECT platform, month, count(*) AS orders, total(source) AS source_gmv,
       total(product) AS product_gmv, total(gmv_incl_shipping_tax) AS order_gmv,
       total(expanded) AS expanded_gmv,
       count(*) FILTER (abs(gmv_incl_shipping_tax - source) >= 0.01) AS orders_off,
       sum(expanded - product)::DECIMAL(28, 6) AS bundle_inflation
FROM fact_order
JOIN sources USING (platform, order_id)
JOIN products USING (platform, order_id)
JOIN expansions USING (platform, order_id)
GROUP BY platform, month
