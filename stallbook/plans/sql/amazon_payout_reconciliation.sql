WITH amounts AS (
    SELECT strip(settlement_id) AS settlement_id, strip(transaction_type) AS transaction_type,
           as_money(product_sales) + as_money(promotional_rebates) + as_money(shipping_credits)
               AS sales,
           as_money(selling_fees) + as_money(fba_fees) + as_money(other_transaction_fees) AS fee,
           as_money(product_sales_tax) + as_money(shipping_credits_tax)
               + as_money(gift_wrap_credits) + as_money(giftwrap_credits_tax)
               + as_money(regulatory_fee) + as_money(tax_on_regulatory_fee)
               + as_money(promotional_rebates_tax) + as_money(marketplace_withheld_tax)
               + as_money(other_amount) AS rest,
           as_money(total_amount) AS paid,
           if(strip(transaction_status) = 'Deferred', paid, 0) AS held
    FROM amazon_settlement
    WHERE lower(strip(order_id)) <> 'order id'
)
SELECT settlement_id, transaction_type, count(*) AS row_count, total(sales) AS gmv,
       total(fee) AS fees, total(rest) AS other_amounts, total(paid) AS total_amount,
       total(held) AS deferred_amount,
       count(*) FILTER (abs(sales + fee + rest - paid) >= 0.01) AS rows_off
FROM amounts
GROUP BY settlement_id, transaction_type
