WITH passing AS (
    SELECT *
    FROM fact_order
    WHERE platform IN ('Amazon', 'TikTok')
      AND coalesce(order_date::DATE BETWEEN DATE '2026-05-01' AND DATE '2026-05-31', true)
), cards AS (
    SELECT platform, list_position, (SELECT coalesce(max(month), '2026-07') FROM passing) AS month,
           total(gmv_incl_shipping_tax) AS gmv, count(order_id) AS orders
    FROM (VALUES ('Amazon', 1), ('TikTok', 2), ('Temu', 3)) AS names(platform, list_position)
    LEFT JOIN passing USING (platform)
    GROUP BY platform, list_position
)
SELECT cards.platform, cards.month, gmv, orders, coalesce(ratio(gmv, orders), 0) AS aov,
       coalesce(target_gmv, 0) AS target_gmv, ratio(gmv, target_gmv) AS achievement,
       greatest(0, least(coalesce(achievement, 0), 1)) AS progress, list_position
FROM cards
LEFT JOIN monthly_targets AS target
    ON target.platform = cards.platform AND target.month = cards.month AND orders > 0
