-- Amazon's and TikTok's lines before their products are looked up.
WITH sales AS (
    SELECT 'Amazon' AS platform, source_path, row_no, order_id, date_time, order_state, sku,
           quantity, as_money(product_sales) + as_money(promotional_rebates) AS gmv_product,
           as_money(shipping_credits) AS shipping_revenue,
           0 AS platform_discount, 0 AS seller_discount
    FROM amazon_settlement
    WHERE lower(strip(order_id)) NOT IN ('', 'order id')
    UNION ALL
    SELECT 'TikTok', source_path, row_no, order_id, created_time, recipient_state, seller_sku,
           quantity, as_money(subtotal_after_discount), as_money(shipping_after_discount),
           as_money(platform_discount), as_money(seller_discount)
    FROM tiktok_orders
    WHERE strip(order_id) <> ''
      AND order_id NOT ILIKE '%platform unique%' AND order_id NOT ILIKE '%order id%'
      AND coalesce(seller_sku, '') NOT ILIKE '%seller sku input by the seller%'
)
SELECT platform, strip(order_id) AS order_id, as_time(date_time) AS order_date, state,
       strip(sku) AS platform_sku, clean_sku(sku) AS clean_platform_sku, clean_sku(sku) AS erp_sku,
       as_quantity(quantity) AS quantity,
       gmv_product::DECIMAL(28, 6) AS gmv_product, shipping_revenue,
       (gmv_product + shipping_revenue)::DECIMAL(28, 6) AS gmv_incl_shipping_tax,
       platform_discount, seller_discount, '' AS settlement_status,
       base_name(source_path) AS source_file, source_path, row_no
FROM sales
JOIN normalize_states ON raw_value = coalesce(order_state, '')
