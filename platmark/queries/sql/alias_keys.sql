-- Each key of the lookup with the alias that applies, if any.
SELECT
    city,
    state,
    count(*) AS entries,
    if(count(DISTINCT city_alt) = 1, any_value(city_alt), NULL) AS city_alt,
    count(DISTINCT city_alt) > 1 AS conflicting
FROM city_aliases
WHERE city IS NOT NULL AND state IS NOT NULL
GROUP BY city, state
