-- The expanded fact with each row's display title.
WITH worded AS (
    SELECT *, array_to_string(
               [capitalized(word) FOR word IN regexp_extract_all(flavor, '[^_\pZ\t-\r\x85]+')]
               || regexp_extract_all(pack_size, '[^\pZ\t-\r\x85]+'), ' ') AS title
    FROM product_expanded
)
SELECT * EXCLUDE (title),
       CASE WHEN lower(strip(master_sku)) IN ('', 'nan', 'none', 'unknown', 'unmatched')
              OR strip(flavor) = '' OR strip(pack_size) = '' OR lower(title) = 'other'
            THEN 'Unmapped SKU' ELSE title END AS sku_title
FROM worded
