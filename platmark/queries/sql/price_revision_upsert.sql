SELECT DISTINCT ON (geoid, reportdate) geoid, reportdate, price AS median_price
FROM price_reports
ORDER BY loaded_at DESC, price DESC NULLS LAST
