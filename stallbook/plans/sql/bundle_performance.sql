WITH listings AS (
    SELECT platform, platform_sku, platform_sku AS bundle_name, total(gmv_incl_shipping_tax) AS gmv,
           count(DISTINCT order_id) AS orders, total(quantity) AS quantity
    FROM fact_product
    WHERE EXISTS (SELECT * FROM bundle_mapping_sheet)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY gmv DESC, platform, platform_sku)::INTEGER AS rank, *,
       ratio(gmv, orders) AS aov
FROM listings
QUALIFY rank <= 20
