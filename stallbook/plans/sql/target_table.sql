WITH targets AS (
    SELECT * REPLACE (strip(platform) AS platform),
           regexp_replace(strip(target_month), '^(\d{4}-\d\d?)$', '\1-1') AS some_day
    FROM target_sheet
)
SELECT row_no,
       strftime(as_time(some_day), '%Y-%m') AS month,
       coalesce(
           marketplace(platform),
           array_to_string(
               [capitalized(run) FOR run IN regexp_extract_all(platform, '\pL+|\PL+')], '')
       ) AS platform,
       coalesce(number_in(target_gmv), 0) AS target_gmv
FROM targets
WHERE platform <> ''
