-- The correlation of two features is the cosine between their centred values.
WITH series AS (
    SELECT feature, if(count(DISTINCT value) > 1, list(gap ORDER BY geoid), NULL) AS gaps
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature) AS gap FROM enriched_points)
    GROUP BY feature
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    list_cosine_similarity(a.gaps, b.gaps) AS corr,
    abs(corr) AS abs_corr
FROM series AS a JOIN series AS b ON a.feature < b.feature
