SELECT *
FROM household_numbers JOIN (
    SELECT geoid, household_id, list_sort(list(position)) AS ones
    FROM household_categories JOIN household_vocabulary USING (attribute, value)
    GROUP BY geoid, household_id
) USING (geoid, household_id)
