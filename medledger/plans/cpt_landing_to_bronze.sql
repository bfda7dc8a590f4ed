-- Reference result of the cpt landing to bronze job (DuckDB, over the raw tables).
SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status FROM cpt_landing
