WITH ranked AS (
    SELECT *, row_number() OVER ranking::INTEGER AS rank, sum(gmv) OVER ranking AS covered,
           sum(gmv) OVER (PARTITION BY platform) AS overall
    FROM (SELECT platform, master_sku, total(gmv) AS gmv
          FROM bundle_revenue_allocation
          GROUP BY ALL)
    WHERE master_sku IS NOT NULL AND gmv > 0
    WINDOW ranking AS (PARTITION BY platform ORDER BY gmv DESC, master_sku)
)
SELECT platform, master_sku, gmv, rank, ratio(covered, overall) AS cumulative_share,
       CASE WHEN covered - gmv < 0.80 * overall THEN 'A'
            WHEN covered - gmv < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
