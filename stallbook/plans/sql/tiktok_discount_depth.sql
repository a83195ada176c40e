WITH families AS (
    SELECT month_of(order_date) AS month, product_family, count(*) AS line_count,
           count(*) FILTER (platform_discount + seller_discount > 0) AS discounted_lines,
           total(gmv_product) AS gmv_product, total(platform_discount) AS platform_discount,
           total(seller_discount) AS seller_discount,
           sum(platform_discount + seller_discount) AS discount,
           sum(gmv_product + platform_discount + seller_discount) AS list_value
    FROM tiktok_fact
    GROUP BY ALL
)
SELECT * EXCLUDE (discount, list_value), ratio(discount, list_value) AS discount_rate,
       ratio(seller_discount, discount) AS seller_funded_share
FROM families
