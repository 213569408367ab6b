SELECT
    geoid,
    geoname AS city,
    CASE lower(geoname) || '/' || state
        WHEN 'ambrelow/OR' THEN 'Brannock'
        WHEN 'mardessa/OR' THEN 'Jessorin'
        WHEN 'selvenor/OR' THEN 'Marrowick'
        ELSE replace(countyname, ' County', '')
    END AS county,
    state
FROM geo SEMI JOIN study_states USING (state)
WHERE geolevel = 'City'
