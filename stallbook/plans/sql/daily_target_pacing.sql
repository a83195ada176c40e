WITH calendar AS (
    SELECT DISTINCT platform, month_of(order_day) AS month,
           unnest(generate_series(
               date_trunc('month', order_day), last_day(order_day), INTERVAL 1 DAY))::DATE AS day
    FROM daily_sales
), days AS (
    SELECT calendar.platform, day AS order_day, coalesce(gmv, 0) AS gmv,
           coalesce(sum(gmv) OVER (PARTITION BY calendar.platform, month ORDER BY day), 0)
               ::DECIMAL(28, 6) AS gmv_to_date,
           coalesce(target_gmv, 0) AS target_gmv
    FROM calendar
    LEFT JOIN monthly_targets USING (platform, month)
    LEFT JOIN daily_sales ON daily_sales.platform = calendar.platform AND order_day = day
)
SELECT *, ratio(gmv_to_date, target_gmv) * day(last_day(order_day)) / day(order_day) AS pace,
       target_gmv > 0 AND gmv_to_date >= target_gmv AS target_reached
FROM days
