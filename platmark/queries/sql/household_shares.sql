SELECT
    geoid,
    attribute,
    value,
    count(*) AS households,
    count(*) / sum(count(*)) OVER (PARTITION BY geoid, attribute) AS share
FROM household_categories
GROUP BY geoid, attribute, value
