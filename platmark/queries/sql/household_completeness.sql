SELECT
    geoid,
    count(household_id) AS households,
    count(*) FILTER (complete) AS complete,
    coalesce(avg((NOT complete)::INT), 0) AS share_dropped
FROM city_dimension LEFT JOIN located_households USING (geoid)
GROUP BY geoid
