WITH exported AS (
    SELECT platform, source_path, strftime(max(exported_at), '%Y-%m') AS export_month
    FROM (SELECT 'Amazon' AS platform, source_path, exported_at FROM amazon_settlement
          UNION SELECT 'TikTok', source_path, exported_at FROM tiktok_orders
          UNION SELECT 'Temu', source_path, exported_at FROM temu_settlement)
    GROUP BY platform, source_path
), added AS (
    SELECT platform, month, export_month, count(*) AS line_count,
           total(gmv_incl_shipping_tax) AS gmv
    FROM fact_product
    JOIN exported USING (platform, source_path)
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (final), ratio(gmv_so_far, final) AS share_so_far
FROM (SELECT *, sum(gmv) OVER (PARTITION BY platform, month) AS final,
             sum(gmv) OVER (PARTITION BY platform, month ORDER BY export_month)::DECIMAL(28, 6)
                 AS gmv_so_far
      FROM added)
