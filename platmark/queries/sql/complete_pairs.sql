-- Every labelled variant of every city that has no null once missing permits count as none.
SELECT *
FROM (
    SELECT * REPLACE (
        coalesce(percprodbuilder, 0) AS percprodbuilder,
        coalesce(totalpermits, 0) AS totalpermits,
        coalesce(prodbuilderpermits, 0) AS prodbuilderpermits
    )
    FROM sales_target
    JOIN market_features USING (city, state)
    JOIN city_presence_flags USING (geoid)
)
WHERE COLUMNS(*) IS NOT NULL
