SELECT geoid, count(*) AS households, avg(COLUMNS(* EXCLUDE (geoid, household_id)))
FROM household_numbers
GROUP BY geoid
