SELECT source_path, row_no, strip(order_id) AS order_id,
       strip(transaction_type) AS transaction_type, strip(transaction_status) AS transaction_status,
       as_money(total_amount) AS total_amount,
       count(DISTINCT source_path) OVER (PARTITION BY identity) AS file_count
FROM (SELECT *, [strip(settlement_id), strip(date_time), strip(transaction_type), strip(order_id),
                 strip(sku), strip(total_amount)] AS identity
      FROM amazon_settlement
      WHERE lower(strip(order_id)) <> 'order id')
QUALIFY source_path = first_value(source_path)
    OVER (PARTITION BY identity ORDER BY exported_at DESC, source_path DESC)
