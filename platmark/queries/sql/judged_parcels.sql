-- Every parcel with finite or null measures, its matching name, and the tests that it passes.
SELECT
    parcel_id,
    stateorprovince AS state,
    if(lower(city) = 'val d orrin', 'val d''orrin', lower(city)) AS name,
    standardizedlandusecode,
    zoning,
    replace(zoning, '-', '')[1:2] AS zone,
    standardizedlandusecode IN (
        'Agricultural / Rural (General)', 'Duplex (2 units, any combination)',
        'Residential (General) (Single)', 'Residential-Vacant Land', 'Single Family Residential',
        'Single Family Residential (Assumed)', 'Single Family Residential w/ADU',
        'Townhouse (Residential)', 'Triplex (3 units, any combination)',
        'Vacant Land - Unspecified Improvement', 'Vacant Land (General)'
    ) AS residential_use,
    zone IN (
        'UR', 'TR', 'TC', 'SZ', 'SR', 'SF', 'RU', 'RS', 'RR', 'RP', 'RL', 'RD', 'RC',
        'RA', 'R7', 'R5', 'R2', 'R1', 'MX', 'MU', 'LM', 'LD', 'FR', 'ER', 'EF', 'EC',
        'E6', 'E4', 'E3', 'E2', 'E ', 'AR', 'AG', 'AF', 'AC', 'A1', 'A ', 'A'
    ) IS NOT FALSE AS residential_zone,
    if(isfinite(COLUMNS('.*(value|amount|lotsize).*')), COLUMNS('.*(value|amount|lotsize).*'), NULL)
        AS '\0'
FROM parcels
