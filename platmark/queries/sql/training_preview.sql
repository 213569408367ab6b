SELECT * FROM training_table ORDER BY geoid LIMIT 50
