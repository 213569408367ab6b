-- Home sales that were not cancelled, with their closing date if it can be read.
SELECT
    *,
    regexp_replace(city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS source_city,
    CASE
        WHEN regexp_matches(closed_date, '^0000|0000$') THEN NULL
        WHEN regexp_full_match(closed_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(closed_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE
    END AS closed_on
FROM home_sales
WHERE status IS DISTINCT FROM 'Cancelled' AND (type LIKE '%Residential%' OR type LIKE '%Regular%')
