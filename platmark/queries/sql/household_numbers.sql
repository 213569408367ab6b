-- The numeric attributes of complete households.
SELECT
    geoid, household_id, numadults, networth, unsecuredcreditcapacity, discincome, donorcapacity,
    investmentpropertiesowned, homevalue, medhomevalue
FROM located_households
WHERE complete
