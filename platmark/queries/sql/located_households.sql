-- Households by city, with whole-number amounts and whether they have every required attribute.
SELECT
    *,
    list_count([
        numadults, networth, unsecuredcreditcapacity, discincome, donorcapacity, homevalue,
        medhomevalue
    ]) = 7
    AND list_count([*COLUMNS('range$|^householdrank$|^generationsinhousehold$')]) = 8 AS complete
FROM (
    SELECT
        geoid,
        record.* EXCLUDE (
            city, state, numberofadults, networth, unsecuredcreditcapacity, discretionaryincome,
            donorcapacity, investmentpropertiesowned, homevalue, medianhomevalue
        ) RENAME (estimatedareacreditrating AS estcreditrating),
        try_cast(round(numberofadults) AS BIGINT) AS numadults,
        try_cast(round(networth) AS BIGINT) AS networth,
        try_cast(round(unsecuredcreditcapacity) AS BIGINT) AS unsecuredcreditcapacity,
        try_cast(round(discretionaryincome) AS BIGINT) AS discincome,
        try_cast(round(donorcapacity) AS BIGINT) AS donorcapacity,
        coalesce(investmentpropertiesowned, 0) AS investmentpropertiesowned,
        try_cast(round(homevalue) AS BIGINT) AS homevalue,
        try_cast(round(medianhomevalue) AS BIGINT) AS medhomevalue
    FROM households AS record
    JOIN city_dimension AS place
        ON lower(record.city) = lower(place.city) AND record.state = place.state
)
