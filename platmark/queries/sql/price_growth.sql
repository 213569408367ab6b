SELECT DISTINCT
    geoid,
    if(past.price = 0, 0, (present.price - past.price) / past.price) AS pricegrowth,
    past.price AS pricepast,
    present.price AS pricenow
FROM price_reports AS past JOIN price_reports AS present USING (geoid)
WHERE past.reportdate = DATE '2019-07-31' AND present.reportdate = DATE '2025-07-31'
