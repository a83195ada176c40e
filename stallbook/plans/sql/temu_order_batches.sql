WITH orders AS (
    SELECT *, regexp_extract_all(batch_numbers, '[^\x{4e00}-\x{9fff}\pZ\t-\r\x85,，;；/、]+') AS found,
           if(len(found) > 0, found, [NULL]) AS batches
    FROM temu_order_info
    WHERE strip(po_order_id) <> ''
)
SELECT source_path, row_no, generate_subscripts(batches, 1)::INTEGER AS batch_position,
       strip(po_order_id) AS order_id, unnest(batches) AS batch_no, state,
       as_time(created_time) AS order_date
FROM orders
JOIN normalize_states ON raw_value = coalesce(recipient_state, '')
