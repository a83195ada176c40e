SELECT * EXCLUDE (month, row_no)
FROM fact_product
WHERE platform = 'Temu'
