SELECT
    city,
    state,
    before.sales AS sales_before,
    after.sales AS sales_after,
    CASE WHEN before.sales IS NULL THEN 'added' WHEN after.sales IS NULL THEN 'removed'
        ELSE 'changed' END AS change
FROM sales_target AS before FULL JOIN (
    SELECT coalesce(city_alt, source_city) AS city, sale.state, count(*) AS sales
    FROM (
        SELECT *, regexp_replace(city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS source_city
        FROM sales_upsert
        WHERE status IS DISTINCT FROM 'Cancelled'
            AND regexp_matches(type, 'Residential|Regular')
            AND regexp_full_match(
                closed_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}'
            )
            AND try_strptime(closed_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])
                >= DATE '2000-01-01'
    ) AS sale
    LEFT JOIN alias_keys AS entry ON entry.city = sale.source_city AND entry.state = sale.state
    WHERE source_city IS NOT NULL AND sale.state IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) >= 6
) AS after USING (city, state)
WHERE before.sales IS DISTINCT FROM after.sales
