WITH ranked AS (
    SELECT platform, dimension,
           row_number() OVER (PARTITION BY platform, dimension ORDER BY gmv DESC, label)::INTEGER
               AS rank,
           label, gmv
    FROM label_sales
)
SELECT *, gmv::DOUBLE / nullif(sum(gmv) OVER (PARTITION BY platform, dimension), 0)::DOUBLE AS share
FROM ranked
WHERE rank <= if(dimension = 'pack_size', 10, 8)
