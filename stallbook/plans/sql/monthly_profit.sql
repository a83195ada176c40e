SELECT platform, month, total(gmv_product) AS gmv_product, total(covered) AS covered_gmv,
       total(earned) AS profit, ratio(profit, covered_gmv) AS blended_margin
FROM (SELECT *, if(profit_margin IS NULL, 0, gmv_product) AS covered,
             (gmv_product * profit_margin)::DECIMAL(28, 6) AS earned
      FROM bundle_revenue_allocation
      LEFT JOIN product_margins USING (master_sku))
GROUP BY platform, month
