WITH weighed AS (
    SELECT *, sum(analysis_quantity) OVER line AS weights, count(*) OVER line AS parts
    FROM expanded_lines
    WINDOW line AS (PARTITION BY line_no)
), shares AS (
    SELECT *, share_of(gmv_product, analysis_quantity, weights, parts) AS sales_share,
           share_of(gmv_incl_shipping_tax, analysis_quantity, weights, parts) AS gmv_share
    FROM weighed
), allocated AS (
    SELECT *, if(parts = 1, gmv_product, zero_small(sales_share)) AS sales,
           if(parts = 1, gmv_incl_shipping_tax, zero_small(gmv_share)) AS gross
    FROM shares
)
SELECT platform, month, master_sku, total(analysis_quantity) AS quantity,
       total(sales) AS gmv_product, total(gross) AS gmv,
       sum(if(is_bundle, gross, 0))::DECIMAL(28, 6) AS bundle_gmv
FROM allocated
GROUP BY platform, month, master_sku
