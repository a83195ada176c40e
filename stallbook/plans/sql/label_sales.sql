-- Sales per platform and label of each chart dimension.
SELECT platform, dimension,
       if(lower(coalesce(cell, '')) IN ('', 'nan', 'none', 'unknown', 'unmatched', 'other'),
          'Unmapped SKU', cell) AS label,
       total(gmv_incl_shipping_tax) AS gmv
FROM (SELECT platform, gmv_incl_shipping_tax, unnest([sku_title, flavor, pack_size]) AS cell,
             unnest(['sku_title', 'flavor', 'pack_size']) AS dimension
      FROM titled_lines)
GROUP BY ALL
