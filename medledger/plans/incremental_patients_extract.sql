-- Reference result of the incremental patients extract job (DuckDB, over the raw tables).
WITH last_loaded AS (
  SELECT c.datasource, c.tablename,
         COALESCE(CAST(timezone('UTC', MAX(l.loaddate)) AS DATE), DATE '1900-01-01') AS last_fetched_date
  FROM (SELECT DISTINCT datasource, tablename FROM load_config) c
  LEFT JOIN load_logs l ON l.data_source = c.datasource AND l.tablename = c.tablename
  GROUP BY c.datasource, c.tablename
)
SELECT p.* FROM emr_patients p, last_loaded s WHERE s.datasource = 'hos-b' AND s.tablename = 'dbo.patients' AND p.datasource = 'hos-b' AND p.Updated_Date >= s.last_fetched_date
