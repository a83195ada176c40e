WITH products AS (
    SELECT master_sku, total(gmv_product) AS gmv_product, total(analysis_quantity) AS quantity,
           count(DISTINCT order_id) AS orders
    FROM product_expanded
    GROUP BY master_sku
), measured AS (
    SELECT products.*, profit_margin::DOUBLE AS profit_margin,
           if(count(profit_margin) OVER () > 0, 'profit_margin', 'quantity') AS y_measure,
           if(y_measure = 'quantity', quantity, profit_margin) AS y
    FROM products
    LEFT JOIN product_margins USING (master_sku)
)
SELECT * EXCLUDE (y), avg(gmv_product) OVER () AS x_mean, avg(y) OVER () AS y_mean,
       if(gmv_product >= x_mean, 'high_', 'low_')
           || CASE WHEN y >= y_mean THEN 'high' WHEN y < y_mean THEN 'low' END AS quadrant
FROM measured
