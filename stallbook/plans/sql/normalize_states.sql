WITH counted AS (
    SELECT coalesce(order_state, '') AS raw_value, count(*) AS cell_count,
           replace(upper(raw_value), '.', '') AS undotted
    FROM (SELECT order_state FROM amazon_settlement
          UNION ALL SELECT recipient_state FROM tiktok_orders
          UNION ALL SELECT recipient_state FROM temu_order_info)
    GROUP BY raw_value
)
SELECT raw_value, cell_count,
       coalesce(code, regexp_extract(strip(raw_value), '^\pL\pL$')) AS state,
       code IS NOT NULL AS known
FROM counted
LEFT JOIN (VALUES $state_spellings) AS states(spelling, code) ON spelling = strip(undotted)
