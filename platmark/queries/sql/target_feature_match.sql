SELECT
    geoid,
    city,
    county,
    state,
    sales,
    CASE WHEN geoid IS NULL THEN 'sales_only' WHEN sales IS NULL THEN 'city_only' ELSE 'both' END
        AS outcome
FROM city_dimension FULL JOIN sales_target USING (city, state)
