SELECT DISTINCT platform, order_id, order_date, platform_sku, quantity, gmv_incl_shipping_tax AS gmv
FROM direct_lines
