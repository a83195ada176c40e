WITH counted AS (
    SELECT coalesce(date_time, '') AS raw_value, count(*) AS cell_count
    FROM (SELECT date_time FROM amazon_settlement
          UNION ALL SELECT created_time FROM tiktok_orders
          UNION ALL SELECT created_time FROM temu_order_info)
    GROUP BY ALL
)
SELECT *, month_of(order_date) AS month
FROM (SELECT *, as_time(raw_value) AS order_date FROM counted)
