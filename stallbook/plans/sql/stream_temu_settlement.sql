SELECT * EXCLUDE (platform_sku, clean_platform_sku, source_file)
FROM temu_net_settlement
