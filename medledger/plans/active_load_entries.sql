-- Reference result of the active load entries job (DuckDB, over the raw tables).
SELECT * FROM load_config WHERE is_active = 1
