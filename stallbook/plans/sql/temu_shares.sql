-- Temu's lines before their products are looked up.
WITH weighed AS (
    SELECT *, sum(quantity) OVER entry AS weights, count(*) OVER entry AS parts
    FROM temu_components
    WINDOW entry AS (PARTITION BY source_path, order_id)
), shares AS (
    SELECT c.* EXCLUDE (origin, weights, parts), settlement_status, source_file,
           share_of(gmv_product, c.quantity, weights, parts) AS sales,
           share_of(shipping_revenue, c.quantity, weights, parts) AS shipping,
           share_of(gmv_incl_shipping_tax, c.quantity, weights, parts) AS gmv
    FROM weighed AS c
    JOIN temu_net_settlement USING (source_path, order_id)
)
SELECT 'Temu' AS platform, shares.* EXCLUDE (sales, shipping, gmv), order_date,
       coalesce(state, '') AS state, zero_small(sales) AS gmv_product,
       zero_small(shipping) AS shipping_revenue, zero_small(gmv) AS gmv_incl_shipping_tax,
       0 AS platform_discount, 0 AS seller_discount
FROM shares
LEFT JOIN temu_order_attrs USING (order_id)
