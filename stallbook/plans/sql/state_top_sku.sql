SELECT scope, state,
       row_number() OVER (PARTITION BY scope, state ORDER BY gmv_product DESC, master_sku)::INTEGER
           AS rank,
       master_sku, gmv_product, quantity
FROM (SELECT scope, state, master_sku, total(gmv_product) AS gmv_product,
             total(analysis_quantity) AS quantity
      FROM mapped_lines
      GROUP BY ALL)
QUALIFY rank <= 3
