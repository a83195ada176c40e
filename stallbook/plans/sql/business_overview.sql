WITH figures AS (
    SELECT (SELECT active_month FROM report_period) AS month,
           total(gmv_incl_shipping_tax) AS gmv, count(DISTINCT order_id) AS orders,
           (SELECT total(target_gmv) FROM target_table JOIN report_period ON month = active_month)
               AS target_gmv
    FROM fact_order
)
SELECT *, ratio(gmv, target_gmv) AS achievement,
       greatest(0, least(coalesce(achievement, 0), 1)) AS progress
FROM figures
WHERE orders > 0
