SELECT geoid, COLUMNS(* EXCLUDE (geoid, city, county, state))::DOUBLE
FROM complete_pairs
QUALIFY 1 = row_number() OVER (
    PARTITION BY geoid
    ORDER BY pricepast, pricenow, medfamincome, popgrowth2010, householdsize, housingunits,
        housingunits_occupied, pop5yrproj
)
