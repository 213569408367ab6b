SELECT
    geoid,
    avg(improved::INT) AS percimprovedlot,
    avg(small::INT) AS percsublot,
    median(assessedlandvalue) AS assessedlandvalue,
    median(marketvalueland) AS marketlandvalue,
    median(totalmarketvalue) AS totalmarketvalue,
    median(taxamount) AS tax,
    count(*) FILTER (improved) AS improvedlot,
    count(*) AS totalreslots,
    median(lotsizeacres) AS medlotsize,
    count(*) FILTER (small) AS sublot
FROM (
    SELECT
        *,
        (greatest(assessedimprovementvalue, marketvalueimprovement) > 0) IS TRUE AS improved,
        (lotsizesquarefeet <= 10890) IS TRUE AS small
    FROM judged_parcels
    WHERE residential_zone AND residential_use
) AS lot
JOIN city_dimension AS place ON lot.name = lower(place.city) AND lot.state = place.state
GROUP BY geoid
