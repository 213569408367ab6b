SELECT
    sale_id,
    closed_on,
    source_city,
    coalesce(city_alt, source_city) AS city,
    sale.state,
    city_alt IS NOT NULL AS aliased
FROM kept_sales AS sale
LEFT JOIN alias_keys AS entry ON entry.city = sale.source_city AND entry.state = sale.state
WHERE closed_on >= DATE '2000-01-01'
