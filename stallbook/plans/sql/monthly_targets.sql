SELECT platform, month, total(target_gmv) AS target_gmv
FROM target_table
GROUP BY ALL
