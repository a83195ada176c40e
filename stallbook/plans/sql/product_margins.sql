SELECT master_sku, number_in(profit_margin) AS profit_margin
FROM unit_economics_sheet
QUALIFY row_number() OVER (PARTITION BY master_sku ORDER BY row_no) = 1
