SELECT source, name AS city, state, count(*) AS records
FROM (
    SELECT 'parcels' AS source, name, state FROM judged_parcels
    UNION ALL
    SELECT 'households', lower(city), state FROM households
) AS record
SEMI JOIN study_states USING (state)
ANTI JOIN city_dimension AS place ON record.name = lower(place.city) AND record.state = place.state
WHERE name IS NOT NULL
GROUP BY ALL
