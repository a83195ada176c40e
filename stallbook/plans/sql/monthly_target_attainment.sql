WITH months AS (
    SELECT platform, month, total(gmv_incl_shipping_tax) AS gmv, count(order_id) AS orders,
           coalesce(min(target_gmv), 0) AS target_gmv
    FROM fact_order
    FULL JOIN monthly_targets USING (platform, month)
    WHERE month IS NOT NULL
    GROUP BY platform, month
), compared AS (
    SELECT now.*, now.gmv - earlier.gmv AS gain, earlier.gmv AS gmv_before,
           sum(now.gmv) OVER so_far AS year_gmv, sum(now.target_gmv) OVER so_far AS year_target
    FROM months AS now
    LEFT JOIN months AS earlier
        ON earlier.platform = now.platform
       AND (earlier.month || '-01')::DATE + INTERVAL 1 MONTH = (now.month || '-01')::DATE
    WINDOW so_far AS (PARTITION BY now.platform, now.month[:4] ORDER BY now.month)
)
SELECT platform, month, gmv, orders, target_gmv, ratio(gmv, target_gmv) AS achievement,
       ratio(gain, gmv_before) AS growth, ratio(year_gmv, year_target) AS ytd_achievement
FROM compared
