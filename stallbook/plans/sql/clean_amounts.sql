WITH cells AS (
    SELECT quantity, [product_sales, promotional_rebates, shipping_credits] AS amounts
    FROM amazon_settlement
    UNION ALL
    SELECT quantity,
           [platform_discount, seller_discount, subtotal_after_discount, shipping_after_discount]
    FROM tiktok_orders
    UNION ALL
    SELECT quantity, [sales_payout, sales_reversal, shipping_payout, shipping_reversal]
    FROM temu_settlement
), counted AS (
    SELECT kind, coalesce(cell, '') AS raw_value, count(*) AS cell_count
    FROM (SELECT 'quantity' AS kind, quantity AS cell FROM cells
          UNION ALL
          SELECT 'money', unnest(amounts) FROM cells)
    GROUP BY ALL
)
SELECT *,
       if(kind = 'money', money_in(raw_value), number_in(raw_value)) IS NOT NULL AS readable,
       if(kind = 'money', as_money(raw_value), as_quantity(raw_value)) AS amount
FROM counted
