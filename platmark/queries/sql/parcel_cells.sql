-- One row per parcel record and measure; the value is finite or null.
SELECT *
FROM (SELECT row_number() OVER () AS record, COLUMNS('value|amount|lotsize') FROM judged_parcels)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (record))))
