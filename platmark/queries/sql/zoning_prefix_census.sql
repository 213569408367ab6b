SELECT
    state,
    zone,
    count(*) AS lots,
    count(DISTINCT zoning) AS spellings,
    bool_and(residential_zone) AS accepted,
    count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM judged_parcels SEMI JOIN study_states USING (state)
WHERE residential_use AND zoning IS NOT NULL
GROUP BY state, zone
