SELECT *
FROM fact_order
WHERE platform <> 'Temu'
