SELECT
    geoid,
    avg(listed::INT) AS percprodbuilder,
    count(*) AS totalpermits,
    count(*) FILTER (listed) AS prodbuilderpermits
FROM new_home_permits
WHERE in_period
GROUP BY geoid
