SELECT
    geoid,
    year::INT AS year,
    coalesce(sales, 0) AS sales,
    coalesce(issued, 0) AS totalpermits,
    coalesce(large, 0) AS prodbuilderpermits,
    coalesce(large / issued, 0) AS percprodbuilder
FROM (
    SELECT geoid, year(closed_on) AS year, count(*) AS sales
    FROM valid_sales JOIN city_dimension USING (city, state)
    GROUP BY ALL
) FULL JOIN (
    SELECT geoid, year(permitdate) AS year, count(*) AS issued, count(*) FILTER (listed) AS large
    FROM new_home_permits
    WHERE permitdate IS NOT NULL
    GROUP BY ALL
) USING (geoid, year)
