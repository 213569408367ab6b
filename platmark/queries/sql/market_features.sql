SELECT *
FROM city_dimension
LEFT JOIN parcel_profile USING (geoid)
LEFT JOIN permit_profile USING (geoid)
LEFT JOIN price_growth USING (geoid)
LEFT JOIN demographic_profile USING (geoid)
