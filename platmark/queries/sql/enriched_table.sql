SELECT *
FROM (
    SELECT * FROM training_cells
    UNION ALL
    SELECT geoid, feature, value
    FROM household_means UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (geoid, households))))
    UNION ALL
    SELECT geoid, feature, coalesce(share, 0)
    FROM (
        SELECT geoid, unnest((SELECT list(feature) FROM household_vocabulary)) AS feature
        FROM household_means
    ) LEFT JOIN (
        SELECT geoid, attribute || '_' || value AS feature, share FROM household_shares
    ) USING (geoid, feature)
)
SEMI JOIN training_table USING (geoid)
SEMI JOIN household_means USING (geoid)
