-- Reference result of the duplicate rows report job (DuckDB, over the raw tables).
SELECT table_name, datasource, COUNT(*) AS row_count, COUNT(DISTINCT h) AS distinct_count, COUNT(*) - COUNT(DISTINCT h) AS repeated_count
FROM (
  SELECT 'emr_transactions' AS table_name, datasource, to_json(t) AS h FROM emr_transactions t
  UNION ALL SELECT 'emr_encounters', datasource, to_json(t) FROM emr_encounters t
  UNION ALL SELECT 'emr_patients', datasource, to_json(t) FROM emr_patients t
  UNION ALL SELECT 'emr_providers', datasource, to_json(t) FROM emr_providers t
  UNION ALL SELECT 'emr_departments', datasource, to_json(t) FROM emr_departments t
) GROUP BY 1, 2
