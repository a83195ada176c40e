SELECT scope, state,
       row_number() OVER (PARTITION BY scope, state ORDER BY gmv_product DESC, flavor)::INTEGER
           AS rank,
       flavor, gmv_product, quantity
FROM (SELECT scope, state, coalesce(flavor, '') AS flavor, total(gmv_product) AS gmv_product,
             total(analysis_quantity) AS quantity
      FROM mapped_lines
      GROUP BY ALL)
QUALIFY rank <= 3
