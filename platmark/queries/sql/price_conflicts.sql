SELECT
    geoid,
    reportdate,
    count(*) AS reports,
    count(DISTINCT [price]) AS prices,
    min(price) AS min_price,
    max(price) AS max_price
FROM price_reports
GROUP BY geoid, reportdate
HAVING prices > 1
