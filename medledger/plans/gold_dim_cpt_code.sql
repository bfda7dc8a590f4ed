-- Reference result of the gold dim cpt code job (DuckDB, over the raw tables).
WITH silver_cpt_shaped AS (
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status,
         (cpt_codes IS NULL OR procedure_code_descriptions IS NULL) AS is_quarantined
  FROM cpt_landing
),
silver_cpt_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cpt_codes ORDER BY ((CASE WHEN cpt_codes IS NULL THEN 1 ELSE 0 END) + (CASE WHEN procedure_code_category IS NULL THEN 1 ELSE 0 END) + (CASE WHEN procedure_code_descriptions IS NULL THEN 1 ELSE 0 END) + (CASE WHEN code_status IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, cpt_codes DESC NULLS LAST, procedure_code_category DESC NULLS LAST, procedure_code_descriptions DESC NULLS LAST, code_status DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
  FROM silver_cpt_shaped WHERE cpt_codes IS NOT NULL
),
silver_cpt AS (
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined, TIMESTAMP '2025-07-01 00:00:00' AS audit_insertdate, TIMESTAMP '2025-07-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM silver_cpt_ranked WHERE _rn = 1
  UNION ALL
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined, TIMESTAMP '2025-07-01 00:00:00' AS audit_insertdate, TIMESTAMP '2025-07-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM (SELECT DISTINCT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined FROM silver_cpt_shaped WHERE cpt_codes IS NULL)
),
dim_cpt AS (
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, TIMESTAMP '2025-07-01 00:00:00' AS refreshed_at
  FROM silver_cpt WHERE is_current AND NOT is_quarantined
)
SELECT * FROM dim_cpt
