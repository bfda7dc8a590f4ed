-- Reference result of the emr metadata load job (DuckDB, over the raw tables).
WITH last_loaded AS (
  SELECT c.datasource, c.tablename,
         COALESCE(CAST(timezone('UTC', MAX(l.loaddate)) AS DATE), DATE '1900-01-01') AS last_fetched_date
  FROM (SELECT DISTINCT datasource, tablename FROM load_config) c
  LEFT JOIN load_logs l ON l.data_source = c.datasource AND l.tablename = c.tablename
  GROUP BY c.datasource, c.tablename
),
entries AS (
  SELECT DISTINCT c.datasource, c.tablename, c.loadtype, c.watermark, l.last_fetched_date
  FROM load_config c JOIN last_loaded l ON l.datasource = c.datasource AND l.tablename = c.tablename
  WHERE c.is_active = 1
    AND c.tablename IN ('dbo.transactions', 'dbo.encounters', 'dbo.patients', 'dbo.providers', 'dbo.departments')
),
source_rows AS (
  SELECT 'dbo.transactions' AS tablename, datasource, ModifiedDate, CAST(NULL AS DATE) AS Updated_Date FROM emr_transactions
  UNION ALL SELECT 'dbo.encounters', datasource, ModifiedDate, NULL FROM emr_encounters
  UNION ALL SELECT 'dbo.patients', datasource, ModifiedDate, Updated_Date FROM emr_patients
  UNION ALL SELECT 'dbo.providers', datasource, NULL, NULL FROM emr_providers
  UNION ALL SELECT 'dbo.departments', datasource, NULL, NULL FROM emr_departments
)
SELECT e.datasource AS data_source, e.tablename, COUNT(r.tablename) AS numberofrowscopied,
       CASE WHEN e.loadtype = 'Incremental' THEN COALESCE(e.watermark, '') ELSE '' END AS watermarkcolumnname,
       TIMESTAMP '2025-07-01 00:00:00' AS loaddate
FROM entries e LEFT JOIN source_rows r
  ON r.tablename = e.tablename AND r.datasource = e.datasource
 AND (e.loadtype <> 'Incremental'
      OR (CASE e.watermark WHEN 'ModifiedDate' THEN r.ModifiedDate WHEN 'Updated_Date' THEN r.Updated_Date END) >= e.last_fetched_date)
GROUP BY e.datasource, e.tablename, e.loadtype, e.watermark
