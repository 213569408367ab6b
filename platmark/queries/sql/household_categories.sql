-- One row per complete household and text attribute, after defaults and the typo repair.
SELECT
    geoid,
    household_id,
    attribute,
    CASE
        WHEN attribute = 'christianfamilies' AND given IS NOT NULL
            THEN replace(given, 'TRURE', 'TRUE')
        WHEN given IS NOT NULL THEN given
        WHEN attribute = 'dwellingtype' THEN 'Other'
        WHEN attribute = 'maritalstatus' THEN 'OTHER'
        WHEN attribute IN ('estcreditrating', 'homeassessedvalue') THEN 'UNKNOWN'
        WHEN regexp_matches(attribute, 'owner$|^(mailorder|newteen|autobuy|recent)') THEN 'NO'
        WHEN attribute IN (
            'childrenpresent', 'childnearhighschoolgraduation', 'soho', 'workingwoman',
            'veteranpresentinhousehold', 'creditcarduser', 'tvsatellitedish', 'millionaire'
        ) THEN 'NO'
        ELSE 'FALSE'
    END AS value
FROM (
    SELECT * EXCLUDE (
        complete, numadults, networth, unsecuredcreditcapacity, discincome, donorcapacity,
        investmentpropertiesowned, homevalue, medhomevalue
    )
    FROM located_households
    WHERE complete
) UNPIVOT INCLUDE NULLS (given FOR attribute IN (COLUMNS(* EXCLUDE (geoid, household_id))))
