SELECT scope, state, total(gmv_incl_shipping_tax) AS gmv, count(DISTINCT order_id) AS orders,
       ratio(gmv, orders) AS aov
FROM (SELECT *, unnest(['All', platform]) AS scope FROM fact_order)
WHERE state <> '' AND NOT (platform = 'Temu' AND state = 'MA')
GROUP BY scope, state
