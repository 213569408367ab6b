SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN') AS corr
FROM parcel_cells AS a JOIN parcel_cells AS b USING (record)
GROUP BY ALL
