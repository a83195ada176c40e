WITH sales AS (
    SELECT platform, active_month AS month, total(gmv_incl_shipping_tax) AS gmv,
           count(DISTINCT order_id) AS orders
    FROM fact_order
    JOIN report_period ON coalesce(month, active_month) = active_month
    GROUP BY platform, active_month
)
SELECT sales.*, ratio(gmv, orders) AS aov, coalesce(target_gmv, 0) AS target_gmv,
       ratio(gmv, target_gmv) AS achievement,
       row_number() OVER (ORDER BY list_position(['Amazon', 'TikTok', 'Temu'], platform))::INTEGER
           AS list_position
FROM sales
LEFT JOIN monthly_targets USING (platform, month)
