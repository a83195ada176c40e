WITH by_quantity AS (
    SELECT master_sku, quadrant AS quadrant_after,
           if(gmv_product >= x_mean, 'high_', 'low_')
               || if(quantity >= avg(quantity) OVER (), 'high', 'low') AS quadrant_before
    FROM product_quadrant
)
SELECT master_sku, margins.master_sku IS NOT NULL AS listed, quadrant_before IS NOT NULL AS sold,
       profit_margin::DOUBLE AS profit_margin, quadrant_before, quadrant_after
FROM by_quantity
FULL JOIN product_margins AS margins USING (master_sku)
WHERE master_sku IS NOT NULL
