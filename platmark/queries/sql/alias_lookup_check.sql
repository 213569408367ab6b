SELECT
    *,
    EXISTS (
        FROM alias_keys AS hop
        WHERE hop.city = entry.city_alt AND hop.state = entry.state AND hop.city_alt <> hop.city
    ) AS chained,
    city_alt IS NOT NULL AND NOT EXISTS (
        FROM city_dimension AS place WHERE place.city = entry.city_alt AND place.state = entry.state
    ) AS unknown_target
FROM alias_keys AS entry
