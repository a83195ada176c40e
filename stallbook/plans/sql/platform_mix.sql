SELECT platform, gmv, ratio(gmv, overall) AS share
FROM (SELECT platform, total(gmv_incl_shipping_tax) AS gmv, sum(gmv) OVER () AS overall
      FROM fact_order
      GROUP BY platform)
