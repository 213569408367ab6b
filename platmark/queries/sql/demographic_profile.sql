SELECT
    geoid,
    CASE housingunits WHEN 0 THEN 0 ELSE 1 - housingunits_occupied / housingunits END
        AS percavailableunits,
    if(isfinite(householdsize), householdsize, NULL) AS householdsize,
    housingunits,
    housingunits_occupied,
    population_5yrprojected AS pop5yrproj,
    CASE population2010 WHEN 0 THEN 0 ELSE population / population2010 - 1 END
        AS popgrowth2010,
    try_cast(round(mfi) AS BIGINT) AS medfamincome
FROM demographics SEMI JOIN study_states USING (state) SEMI JOIN city_dimension USING (geoid)
WHERE geolevel = 'City'
