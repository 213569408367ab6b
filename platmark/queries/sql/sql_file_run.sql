SELECT *
FROM city_dimension
LEFT JOIN parcel_profile USING (geoid)
LEFT JOIN (
    SELECT
        geoid,
        avg(listed::INT) AS percprodbuilder,
        count(*) AS totalpermits,
        count(*) FILTER (listed) AS prodbuilderpermits
    FROM new_home_permits
    WHERE permitdate BETWEEN DATE '2021-08-01' AND DATE '2024-08-01'
    GROUP BY geoid
) USING (geoid)
LEFT JOIN (
    SELECT DISTINCT
        geoid,
        if(past.price = 0, 0, (present.price - past.price) / past.price) AS pricegrowth,
        past.price AS pricepast,
        present.price AS pricenow
    FROM price_reports AS past JOIN price_reports AS present USING (geoid)
    WHERE past.reportdate = DATE '2020-07-31' AND present.reportdate = DATE '2024-07-31'
) USING (geoid)
LEFT JOIN demographic_profile USING (geoid)
