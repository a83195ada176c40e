WITH summed AS (
    SELECT source_path, order_id,
           coalesce(string_agg(DISTINCT platform_sku, ' + ' ORDER BY platform_sku)
               FILTER (platform_sku NOT IN ('', 'nan')), '') AS platform_sku,
           coalesce(string_agg(DISTINCT clean_platform_sku, ' + ' ORDER BY clean_platform_sku)
               FILTER (clean_platform_sku NOT IN ('', 'nan')), '') AS clean_platform_sku,
           total(quantity) AS quantity,
           ((total(sales_payout) - abs(total(sales_reversal))) * 1.25)::DECIMAL(28, 6) AS sales,
           total(shipping_payout) - abs(total(shipping_reversal)) AS shipping
    FROM temu_lines
    GROUP BY source_path, order_id
), netted AS (
    SELECT * EXCLUDE (sales, shipping),
           zero_small(sales) AS gmv_product, zero_small(shipping) AS shipping_revenue,
           gmv_product + shipping_revenue AS gmv
    FROM summed
)
SELECT * EXCLUDE (gmv), zero_small(gmv) AS gmv_incl_shipping_tax,
       if(regexp_matches(lower(base_name(source_path)), 'unsettled|未结算'), 'Unsettled', 'Settled')
           AS settlement_status,
       base_name(source_path) AS source_file
FROM netted
