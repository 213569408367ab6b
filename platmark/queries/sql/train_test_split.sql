SELECT geoid, if(100 * earlier < 15 * count(*) OVER (), 'test', 'train') AS split
FROM (
    SELECT geoid, row_number() OVER (ORDER BY md5('100:' || geoid), geoid) - 1 AS earlier
    FROM training_table
)
