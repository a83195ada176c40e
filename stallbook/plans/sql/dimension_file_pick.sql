WITH candidates AS (
    SELECT source_path, translate(lower(base_name(source_path)), '_-', '  ') AS name,
           CASE WHEN regexp_matches(name, 'sku mapping|平台sku映射') THEN 'sku_mapping'
                WHEN regexp_matches(name, 'bundle|组包') THEN 'bundle_mapping'
                WHEN contains(name, 'target') THEN 'target_table'
                WHEN contains(name, 'sku') THEN 'sku_master' END AS dimension
    FROM export_files
    WHERE regexp_full_match(source_path, 'config/[^/]*\.(?i:csv|xlsx|xls)')
      AND NOT starts_with(source_path, 'config/~$')
)
SELECT dimension, min(source_path) AS source_path, count(source_path) AS candidates
FROM unnest(['sku_mapping', 'bundle_mapping', 'target_table', 'sku_master']) AS wanted(dimension)
LEFT JOIN candidates USING (dimension)
GROUP BY dimension
