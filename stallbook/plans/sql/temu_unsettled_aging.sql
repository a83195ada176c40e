WITH waiting AS (
    SELECT min(exported_at)::DATE AS first_listed,
           last(gmv_incl_shipping_tax ORDER BY exported_at, source_path) AS gmv,
           DATE '2026-07-01' - first_listed AS age
    FROM temu_net_settlement
    JOIN (SELECT source_path, max(exported_at) AS exported_at FROM temu_settlement GROUP BY ALL)
        USING (source_path)
    GROUP BY order_id
    HAVING bool_and(settlement_status = 'Unsettled')
)
SELECT CASE WHEN age >= 180 THEN 180 WHEN age >= 90 THEN 90 WHEN age >= 60 THEN 60
            WHEN age >= 30 THEN 30 ELSE 0 END AS min_age_days,
       count(*) AS orders, total(gmv) AS gmv, min(first_listed) AS first_listed
FROM waiting
GROUP BY min_age_days
