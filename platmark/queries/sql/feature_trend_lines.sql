SELECT feature, geoid, value, sales, slope, intercept, intercept + slope * value AS fitted
FROM training_points LEFT JOIN (
    SELECT feature, regr_slope(sales, value) AS slope, regr_intercept(sales, value) AS intercept
    FROM training_points
    GROUP BY feature
    HAVING count(DISTINCT value) > 1
) USING (feature)
WHERE feature IN (
    'percsublot', 'percprodbuilder', 'popgrowth2010', 'medfamincome', 'builderfootprint', 'homecity'
)
