WITH ranked AS (
    SELECT dimension,
           row_number() OVER (PARTITION BY dimension ORDER BY gmv DESC, label)::INTEGER AS rank,
           label, gmv
    FROM (SELECT dimension, label, total(gmv) AS gmv FROM label_sales GROUP BY ALL)
)
SELECT *, gmv::DOUBLE / nullif(sum(gmv) OVER (PARTITION BY dimension), 0)::DOUBLE AS share
FROM ranked
WHERE rank <= CASE dimension WHEN 'sku_title' THEN 10 WHEN 'flavor' THEN 8 END
