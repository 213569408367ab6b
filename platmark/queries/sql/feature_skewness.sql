SELECT
    feature,
    count(*) AS n,
    CASE
        WHEN n < 3 THEN NULL
        WHEN count(DISTINCT value) = 1 THEN 0
        ELSE avg(gap ** 3) / avg(gap ** 2) ** 1.5 * sqrt(n * (n - 1)) / (n - 2)
    END AS skewness
FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature) AS gap FROM training_points)
GROUP BY feature
