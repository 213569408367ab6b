SELECT
    feature,
    count(*) AS n,
    slope,
    intercept,
    if(count(DISTINCT sales) > 1, 1 - avg(error ** 2) / var_pop(sales), NULL) AS r2,
    avg(abs(error)) AS mae,
    mae / sum(sales) AS mae_over_total,
    if(r2 IS NOT NULL, corr(sales, value), NULL) AS corr
FROM (
    SELECT *, intercept + slope * value - sales AS error
    FROM enriched_points LEFT JOIN (
        SELECT feature, regr_slope(sales, value) AS slope, regr_intercept(sales, value) AS intercept
        FROM enriched_points
        GROUP BY feature
        HAVING count(DISTINCT value) > 1
    ) USING (feature)
)
GROUP BY feature, slope, intercept
