-- Approved single-family permits in the study's cities, of any date.
SELECT
    city_geoid AS geoid,
    builder,
    permitdate,
    permitdate BETWEEN DATE '2022-08-01' AND DATE '2025-08-01' AS in_period,
    (builder IN (SELECT builder FROM large_builders)) IS TRUE AS listed
FROM permits SEMI JOIN study_states USING (state)
WHERE permitstatus = 'Approved'
    AND class = 'Residential'
    AND type = 'Single Family Residence'
    AND city_geoid IN (SELECT geoid FROM city_dimension)
