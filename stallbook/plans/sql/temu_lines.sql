SELECT source_path, row_no,
       last_value(nullif(strip(po_order_id), '') IGNORE NULLS)
           OVER (PARTITION BY source_path ORDER BY row_no) AS order_id,
       strip(platform_sku) AS platform_sku, clean_sku(platform_sku) AS clean_platform_sku,
       as_quantity(quantity) AS quantity,
       as_money(sales_payout) AS sales_payout, as_money(sales_reversal) AS sales_reversal,
       as_money(shipping_payout) AS shipping_payout,
       as_money(shipping_reversal) AS shipping_reversal
FROM temu_settlement
QUALIFY order_id IS NOT NULL
