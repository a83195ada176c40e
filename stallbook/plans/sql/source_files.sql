-- The source notes without their freely worded rule.
SELECT area, count(source_path) AS file_count,
       coalesce(string_agg(base_name(source_path), '; ' ORDER BY source_path), fixed) AS files
FROM (VALUES ('Amazon', ''), ('TikTok', ''), ('Temu', ''), ('Config', 'config'),
             ('Unmatched SKU', 'unmatched_sku')) AS areas(area, fixed)
LEFT JOIN (SELECT 'Amazon' AS area, source_path FROM amazon_settlement
           UNION SELECT 'TikTok', source_path FROM tiktok_orders
           UNION SELECT 'Temu', source_path FROM temu_settlement) USING (area)
GROUP BY area, fixed
