SELECT parcel_id, geoid, standardizedlandusecode, zone
FROM judged_parcels AS lot JOIN city_dimension AS place
    ON lot.name = lower(place.city) AND lot.state = place.state
WHERE residential_use AND residential_zone
