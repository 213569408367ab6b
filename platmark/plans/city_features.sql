-- The city feature table in Spark SQL, for analysts who would rather edit a query than Python.
-- Run it with plans.feature_sql.city_features, which binds the tables, code lists and dates,
-- and marks each parcel as a small_lot or not.

WITH Cities AS (
    SELECT
        geoid,
        geoname AS city,
        coalesce(
            try_element_at(:county_overrides, concat(lower(geoname), ', ', state)),
            replace(countyname, ' County', '')
        ) AS county,
        state
    FROM IDENTIFIER(:geo)
    WHERE geolevel = :city_level AND state IN (:states)
),

-- NaN sorts above infinity, so "x < infinity" also rules out NaN.
Lots AS (
    SELECT
        coalesce(try_element_at(:name_repairs, lower(city)), lower(city)) AS name,
        stateorprovince AS state,
        array(
            if(abs(assessedlandvalue) < double('inf'), assessedlandvalue, NULL),
            if(abs(marketvalueland) < double('inf'), marketvalueland, NULL),
            if(abs(totalmarketvalue) < double('inf'), totalmarketvalue, NULL),
            if(abs(taxamount) < double('inf'), taxamount, NULL),
            if(abs(lotsizeacres) < double('inf'), lotsizeacres, NULL)
        ) AS measures,
        (assessedimprovementvalue > 0 AND assessedimprovementvalue < double('inf'))
            OR (marketvalueimprovement > 0 AND marketvalueimprovement < double('inf')) AS improved,
        small_lot AS small
    FROM IDENTIFIER(:parcels)
    WHERE city IS NOT NULL
        AND stateorprovince IN (:states)
        AND standardizedlandusecode IN (:land_uses)
        AND (zoning IS NULL OR substring(replace(zoning, '-', ''), 1, 2) IN (:zones))
),

LotCounts AS (
    SELECT name, state, count(*) AS lots, count_if(improved) AS improved, count_if(small) AS small
    FROM Lots
    GROUP BY name, state
),

-- median() would hold all lots of a city in one task. So values are counted in bands about 0.1% wide,
-- and only the one or two bands at the halfway point are sorted.
LotValues AS (
    SELECT name, state, slot, nvl(floor(asinh(value) * 1024), 0) AS band, value, count(*) AS copies
    FROM Lots
    LATERAL VIEW posexplode(measures) AS slot, value
    WHERE value IS NOT NULL
    GROUP BY name, state, slot, value
),

Bands AS (
    SELECT
        name, state, slot, band,
        sum(copies) AS size,
        sum(sum(copies)) OVER (PARTITION BY name, state, slot ORDER BY band) - sum(copies) AS below,
        sum(sum(copies)) OVER (PARTITION BY name, state, slot) / 2 AS half
    FROM LotValues
    GROUP BY name, state, slot, band
),

MiddleValues AS (
    SELECT
        name, state, slot, value, copies, half,
        below + sum(copies) OVER (PARTITION BY name, state, slot, band ORDER BY value) AS reached
    FROM LotValues JOIN Bands USING (name, state, slot, band)
    WHERE half BETWEEN below AND below + size
),

Medians AS (
    SELECT name, state, slot, median(value) AS value
    FROM MiddleValues
    WHERE half BETWEEN reached - copies AND reached
    GROUP BY name, state, slot
),

LotMedians AS (
    SELECT * FROM Medians PIVOT (max(value) FOR slot IN (
        0 AS AssessedLandValue, 1 AS MarketLandValue, 2 AS TotalMarketValue, 3 AS Tax, 4 AS MedLotSize
    ))
),

Land AS (
    SELECT * FROM LotCounts LEFT JOIN LotMedians USING (name, state)
),

NewHomes AS (
    SELECT
        city_geoid AS geoid,
        builder IN (SELECT builder FROM IDENTIFIER(:large_builders)) AS large
    FROM IDENTIFIER(:permits)
    WHERE permitdate BETWEEN :permits_from AND :permits_to
        AND permitstatus = :permit_status
        AND class = :permit_class
        AND type = :permit_type
        AND state IN (:states)
),

Competition AS (
    SELECT geoid, count(*) AS permits, count_if(large) AS large FROM NewHomes GROUP BY geoid
),

PriceReports AS (
    SELECT DISTINCT
        replace(geoid_sk, 'geoId/', '') AS geoid,
        reportdate,
        CASE WHEN abs(median_price) < double('inf') THEN median_price END AS price
    FROM IDENTIFIER(:home_prices)
),

Prices AS (
    SELECT geoid, earlier.price AS past, later.price AS present
    FROM PriceReports AS earlier JOIN PriceReports AS later USING (geoid)
    WHERE earlier.reportdate = :price_past AND later.reportdate = :price_now
),

Census AS (
    SELECT *, double(population) - population2010 AS newcomers
    FROM IDENTIFIER(:demographics)
    WHERE geolevel = :city_level AND state IN (:states)
)

SELECT
    Cities.geoid AS GeoId,
    Cities.city AS City,
    Cities.county AS County,
    Cities.state AS State,
    improved / lots AS PercImprovedLot,
    small / lots AS PercSubLot,
    AssessedLandValue,
    MarketLandValue,
    TotalMarketValue,
    Tax,
    improved AS ImprovedLot,
    lots AS TotalResLots,
    MedLotSize,
    small AS SubLot,
    large / permits AS PercProdBuilder,
    permits AS TotalPermits,
    large AS ProdBuilderPermits,
    if(past = 0, 0D, (present - past) / past) AS PriceGrowth,
    past AS PricePast,
    present AS PriceNow,
    if(housingunits = 0, 0D, 1 - housingunits_occupied / housingunits) AS PercAvailableUnits,
    CASE WHEN abs(householdsize) < double('inf') THEN householdsize END AS HouseholdSize,
    housingunits AS HousingUnits,
    housingunits_occupied AS HousingUnits_Occupied,
    population_5yrprojected AS Pop5YrProj,
    if(population2010 = 0, 0D, newcomers / population2010) AS PopGrowth2010,
    try_cast(round(mfi) AS BIGINT) AS MedFamIncome
FROM Cities
LEFT JOIN Land ON Land.name = lower(Cities.city) AND Land.state = Cities.state
LEFT JOIN Competition ON Competition.geoid = Cities.geoid
LEFT JOIN Prices ON Prices.geoid = Cities.geoid
LEFT JOIN Census ON Census.geoid = Cities.geoid
