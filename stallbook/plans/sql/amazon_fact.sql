SELECT * EXCLUDE (month)
FROM fact_product
WHERE platform = 'Amazon'
