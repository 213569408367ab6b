SELECT
    geoid,
    coalesce(max(builderfootprint) FILTER (isfinite(builderfootprint)), 0) AS builderfootprint,
    (lower(city) IS NOT DISTINCT FROM 'quillhaven')::INT AS homecity
FROM city_dimension LEFT JOIN presence USING (city, county, state)
GROUP BY geoid, city
