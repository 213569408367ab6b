SELECT 'base' AS store, * FROM training_cells
UNION ALL
SELECT 'enriched', * FROM enriched_table
