-- How cells are read. A macro may use those above it.
CREATE MACRO strip(cell) AS
    regexp_replace(coalesce(cell, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g');

CREATE MACRO base_name(cell) AS regexp_extract(cell, '[^/]*$');

CREATE MACRO number_in(cell) AS
    CASE WHEN regexp_full_match(strip(cell), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND abs(try_cast(strip(cell) AS DOUBLE)) < 1e10
         THEN try_cast(strip(cell) AS DECIMAL(28, 6)) END;

CREATE MACRO money_in(cell) AS [number_in(bare) FOR bare IN [translate(cell, '(),$¥￥', '-')]][1];

CREATE MACRO as_money(cell) AS coalesce(money_in(cell), 0);

CREATE MACRO as_quantity(cell) AS coalesce(number_in(cell), 1);

CREATE MACRO total(cell) AS coalesce(sum(cell), 0)::DECIMAL(28, 6);

CREATE MACRO zero_small(cell) AS if(abs(cell) >= 0.01, cell, 0)::DECIMAL(28, 6);

CREATE MACRO ratio(dividend, divisor) AS dividend::DOUBLE / nullif(divisor, 0)::DOUBLE;

CREATE MACRO millionths(cell) AS (cell * 1000000)::HUGEINT;

-- DuckDB divides decimals as doubles, so shares are rounded in whole millionths.
CREATE MACRO share_of(whole, weight, weights, parts) AS
    (sign(whole) * if(
        weights > 0,
        sign(weight) * ((2 * abs(millionths(whole) * millionths(weight)) + millionths(weights))
                        // (2 * millionths(weights))),
        (2 * abs(millionths(whole)) + parts) // (2 * parts)
    ))::DECIMAL(30, 0) * 0.000001;

CREATE MACRO unzoned_time(cell) AS
    CASE
        WHEN regexp_full_match(cell, '[A-Z]{3} \d\d?, \d{4} \d\d?:\d\d:\d\d [AP]M')
            THEN try_strptime(cell, '%b %d, %Y %I:%M:%S %p')
        WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M')
            THEN try_strptime(cell, '%m/%d/%Y %I:%M:%S %p')
        WHEN regexp_full_match(cell, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN try_strptime(regexp_replace(cell, '(Z|[+-]\d\d:\d\d)$', ''), '%Y-%m-%dT%H:%M:%S')
        WHEN regexp_full_match(cell, '\d{4}(-\d\d?-|/\d\d?/)\d\d?( \d\d?:\d\d(:\d\d)?)?')
            THEN try_strptime(
                replace(cell, '/', '-'), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
        WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?')
            THEN try_strptime(cell, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
    END;

CREATE MACRO as_time(cell) AS
    [parsed FOR parsed IN [
        unzoned_time(bare)
        FOR bare IN [regexp_replace(upper(strip(cell)), ' ([ECMP][SD]T|UTC|GMT)$', '')]
    ] IF year(parsed) BETWEEN 1678 AND 2261][1];

CREATE MACRO month_of(cell) AS strftime(cell, '%Y-%m');

CREATE MACRO clean_sku(cell) AS
    [strip(bare) FOR bare IN [regexp_replace(strip(cell), '(?i)-FB[AM]$', '')]][1];

CREATE MACRO item_code(cell) AS regexp_replace(strip(cell), '\.0$', '');

CREATE MACRO marketplace(cell) AS
    CASE replace(lower(strip(cell)), ' ', '')
        WHEN 'amazon' THEN 'Amazon' WHEN 'tiktok' THEN 'TikTok' WHEN 'temu' THEN 'Temu' END;

CREATE MACRO capitalized(cell) AS upper(cell[1]) || lower(cell[2:]);

CREATE MACRO listed(cell) AS
    list_sort(list_distinct(
        list(strip(cell)) FILTER (lower(strip(cell)) NOT IN ('', 'nan', 'none', 'null'))));
