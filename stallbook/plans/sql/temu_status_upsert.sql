WITH entries AS (
    SELECT order_id, settlement_status, gmv_incl_shipping_tax AS gmv,
           settlement_status = 'Settled' OR 1 = row_number() OVER (
               PARTITION BY order_id ORDER BY settlement_status, exported_at DESC, source_path DESC
           ) AS counts
    FROM temu_net_settlement
    JOIN (SELECT source_path, max(exported_at) AS exported_at FROM temu_settlement GROUP BY ALL)
        USING (source_path)
)
SELECT order_id, min(settlement_status) FILTER (counts) AS settlement_status,
       sum(if(counts, gmv, 0))::DECIMAL(28, 6) AS gmv,
       sum(if(counts, 0, gmv))::DECIMAL(28, 6) AS superseded_gmv, count(*) AS entry_count
FROM entries
GROUP BY order_id
