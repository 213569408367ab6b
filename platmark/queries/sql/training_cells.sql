-- The training table, one row per cell.
SELECT * FROM training_table UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (geoid))))
