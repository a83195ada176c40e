WITH calendar AS (
    SELECT platform,
           unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE
               AS order_day
    FROM daily_sales
    GROUP BY platform
), days AS (
    SELECT platform, order_day, coalesce(gmv, 0) AS gmv
    FROM calendar
    LEFT JOIN daily_sales USING (platform, order_day)
), measured AS (
    SELECT *, sum(gmv) OVER (PARTITION BY platform ORDER BY order_day ROWS 6 PRECEDING)
                  ::DECIMAL(28, 6) AS gmv_7d,
           if(count(*) OVER recent = 28, avg(gmv) OVER recent, NULL) AS baseline,
           if(count(*) OVER recent = 28, stddev_samp(gmv) OVER recent, NULL) AS deviation
    FROM days
    WINDOW recent AS (
        PARTITION BY platform ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN gmv > baseline + 3 * deviation THEN 'high'
               WHEN gmv < baseline - 3 * deviation THEN 'low'
               ELSE 'normal' END AS flag
FROM measured
