-- The reports that name a place and a date.
SELECT
    replace(geoid_sk, 'geoId/', '') AS geoid,
    reportdate,
    if(isfinite(median_price), median_price, NULL) AS price,
    loaded_at
FROM home_prices
WHERE geoid_sk IS NOT NULL AND reportdate IS NOT NULL
