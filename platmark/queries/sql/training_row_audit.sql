SELECT *, if(rows_before = 0, 0, (rows_before - rows_after) / rows_before) AS share_dropped
FROM (
    SELECT
        'drop_incomplete' AS step,
        (SELECT count(*) FROM market_features FULL JOIN sales_target USING (city, state))
            AS rows_before,
        (SELECT count(*) FROM complete_pairs) AS rows_after
    UNION ALL
    SELECT 'dedupe', count(*), count(DISTINCT geoid) FROM complete_pairs
    UNION ALL
    SELECT 'split', count(*), count(*) FILTER (split = 'train') FROM train_test_split
)
