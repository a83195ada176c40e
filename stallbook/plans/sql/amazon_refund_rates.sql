WITH typed AS (
    SELECT amazon_fact.*, strip(transaction_type) AS kind
    FROM amazon_fact
    JOIN amazon_settlement USING (source_path, row_no)
    WHERE order_date IS NOT NULL
)
SELECT sale.master_sku, month_of(sale.order_date) AS month, count(*) AS sold_lines,
       count(refund.order_date) AS refunded_lines, refunded_lines / sold_lines AS refund_rate,
       avg(epoch(refund.order_date) - epoch(sale.order_date)) / 86400 AS mean_delay_days
FROM (SELECT * FROM typed WHERE kind = 'Order') AS sale
ASOF LEFT JOIN (SELECT * FROM typed WHERE kind = 'Refund') AS refund
    ON refund.order_id = sale.order_id AND refund.clean_platform_sku = sale.clean_platform_sku
   AND sale.order_date <= refund.order_date
GROUP BY 1, 2
