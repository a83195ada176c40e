SELECT order_id, batch_no, strip(shipment.warehouse_order_id) AS warehouse_order_id,
       min(greatest(info.exported_at, shipment.exported_at)) AS matched_at
FROM temu_order_batches
JOIN temu_order_info AS info USING (source_path, row_no)
JOIN warehouse_orders AS shipment ON strip(order_reference_no) = batch_no
WHERE strip(shipment.warehouse_order_id) <> ''
  AND shipment.exported_at BETWEEN info.exported_at - INTERVAL 45 DAY
                               AND info.exported_at + INTERVAL 45 DAY
GROUP BY ALL
