-- Every enriched feature value of every training city, beside the city's sales.
SELECT feature, geoid, value, sales
FROM enriched_table JOIN training_table USING (geoid) JOIN train_test_split USING (geoid)
WHERE split = 'train' AND feature <> 'sales'
