WITH summed AS (
    SELECT platform, order_id, min(order_date) AS order_date,
           coalesce(first(state ORDER BY source_path, row_no) FILTER (state <> ''), '') AS state,
           total(quantity) AS quantity, sum(gmv_product) AS sales,
           sum(shipping_revenue) AS shipping, sum(gmv_incl_shipping_tax) AS gmv,
           listed(settlement_status) AS statuses, listed(source_file) AS files
    FROM fact_product
    GROUP BY platform, order_id
)
SELECT platform, order_id, order_date, state, quantity, zero_small(sales) AS gmv_product,
       zero_small(shipping) AS shipping_revenue, zero_small(gmv) AS gmv_incl_shipping_tax,
       zero_small(gmv) AS aov, coalesce(array_to_string(statuses, '/'), '') AS settlement_status,
       coalesce(array_to_string(files, '; '), '') AS source_file, month_of(order_date) AS month
FROM summed
