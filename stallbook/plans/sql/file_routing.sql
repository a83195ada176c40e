WITH named AS (
    SELECT source_path, base_name(source_path) AS source_file, lower(source_file) AS name,
           length(hex(file_bytes)) // 2 AS size_bytes
    FROM export_files
)
SELECT * EXCLUDE (name),
       CASE
           WHEN NOT starts_with(source_path, 'raw_data/') OR starts_with(name, '~$')
             OR NOT regexp_matches(name, '\.(csv|xlsx|xls)$') THEN 'ignored'
           WHEN regexp_matches(name, '订单信息|order[_ ]info') THEN 'order_info'
           WHEN regexp_matches(name, '谷仓|gucang|warehouse') THEN 'warehouse'
           WHEN regexp_matches(name, 'tik ?tok') THEN 'tiktok'
           WHEN contains(name, 'amazon') AND NOT contains(name, 'temu') THEN 'amazon'
           WHEN regexp_matches(name, 'temu|settled|结算') THEN 'temu_settlement'
           ELSE 'unknown'
       END AS role,
       CASE WHEN role <> 'temu_settlement' THEN ''
            WHEN regexp_matches(name, 'unsettled|未结算') THEN 'Unsettled'
            ELSE 'Settled' END AS settlement_status
FROM named
