SELECT array_to_string(
           [name FOR name IN ['Amazon', 'TikTok', 'Temu'] IF list_contains(present, name)], ', '
       ) AS platforms,
       first_day, last_day, coalesce(month_of(last_day), '2026-07') AS active_month, undated_orders
FROM (SELECT list(DISTINCT platform) AS present, min(order_date)::DATE AS first_day,
             max(order_date)::DATE AS last_day, count(*) - count(order_date) AS undated_orders
      FROM fact_order)
