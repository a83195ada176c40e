WITH counted AS (
    SELECT kind, coalesce(sku, '') AS raw_value, count(*) AS cell_count
    FROM (SELECT 'listing' AS kind, sku FROM amazon_settlement
          UNION ALL SELECT 'listing', seller_sku FROM tiktok_orders
          UNION ALL SELECT 'listing', platform_sku FROM temu_settlement
          UNION ALL SELECT 'code', erp_sku FROM warehouse_products)
    GROUP BY ALL
)
SELECT *, if(kind = 'code', item_code(raw_value), clean_sku(raw_value)) AS clean_value
FROM counted
