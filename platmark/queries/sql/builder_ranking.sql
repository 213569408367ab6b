SELECT
    builder,
    count(*) AS totalpermits,
    count(DISTINCT geoid) AS cities,
    count(*) / (SELECT count(*) FROM new_home_permits WHERE in_period) AS share,
    rank() OVER (ORDER BY count(*) DESC) AS rank,
    bool_and(listed) AS listed
FROM new_home_permits
WHERE in_period AND builder IS NOT NULL
GROUP BY builder
