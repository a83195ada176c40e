WITH cells AS (
    SELECT 'amazon_settlement' AS source_table, 'Amazon' AS platform, source_path, row_no,
           column_name, raw_value
    FROM amazon_settlement UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        order_id, date_time, order_state, quantity, product_sales, promotional_rebates,
        shipping_credits))
    UNION ALL
    SELECT 'tiktok_orders', 'TikTok', source_path, row_no, column_name, raw_value
    FROM tiktok_orders UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        order_id, created_time, recipient_state, quantity, platform_discount, seller_discount,
        subtotal_after_discount, shipping_after_discount))
    UNION ALL
    SELECT 'temu_settlement', 'Temu', source_path, row_no, column_name, raw_value
    FROM temu_settlement UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        po_order_id, quantity, sales_payout, sales_reversal, shipping_payout, shipping_reversal))
), kept AS (
    SELECT platform, source_path, row_no, true AS is_order FROM direct_lines
    UNION
    SELECT 'Temu', source_path, row_no, true FROM temu_lines
), judged AS (
    SELECT cells.* EXCLUDE (platform),
           CASE
               WHEN column_name LIKE '%order_id' THEN if(is_order, NULL, 'not_an_order')
               WHEN is_order IS NULL OR strip(raw_value) = '' THEN NULL
               WHEN column_name LIKE '%time' THEN if(as_time(raw_value) IS NULL, 'bad_time', NULL)
               WHEN column_name LIKE '%state' THEN if(state = '', 'bad_state', NULL)
               WHEN column_name = 'quantity'
                   THEN if(number_in(raw_value) IS NULL, 'bad_quantity', NULL)
               WHEN money_in(raw_value) IS NULL THEN 'bad_money'
           END AS problem
    FROM cells
    LEFT JOIN kept USING (platform, source_path, row_no)
    LEFT JOIN normalize_states USING (raw_value)
)
SELECT *
FROM judged
WHERE problem IS NOT NULL
