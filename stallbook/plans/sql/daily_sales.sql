SELECT platform, order_date::DATE AS order_day, total(gmv_incl_shipping_tax) AS gmv
FROM fact_order
WHERE order_date IS NOT NULL
GROUP BY ALL
