SELECT
    attribute,
    value,
    attribute || '_' || value AS feature,
    (row_number() OVER (ORDER BY attribute, value) - 1)::INT AS position,
    count(*) AS households
FROM household_categories
GROUP BY attribute, value
