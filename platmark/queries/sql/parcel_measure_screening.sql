WITH points AS (
    SELECT measure.feature, measure.value AS x, worth.value AS y
    FROM parcel_cells AS measure JOIN parcel_cells AS worth USING (record)
    WHERE worth.feature = 'totalmarketvalue' AND measure.feature <> worth.feature
        AND x IS NOT NULL AND y IS NOT NULL
)
SELECT
    feature,
    count(*) AS n,
    slope,
    intercept,
    if(count(DISTINCT y) > 1, 1 - avg((intercept + slope * x - y) ** 2) / var_pop(y), NULL) AS r2,
    avg(abs(intercept + slope * x - y)) AS mae,
    if(r2 IS NOT NULL, corr(x, y), NULL) AS corr,
    CASE WHEN n < 3 THEN NULL WHEN slope IS NULL THEN 0 ELSE skewness(x) END AS skewness
FROM points LEFT JOIN (
    SELECT feature, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY feature
    HAVING count(DISTINCT x) > 1
) USING (feature)
GROUP BY feature, slope, intercept
