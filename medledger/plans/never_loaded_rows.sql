-- Reference result of the never loaded rows job (DuckDB, over the raw tables).
SELECT c.datasource, c.tablename, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE CASE c.watermark WHEN 'ModifiedDate' THEN r.ModifiedDate WHEN 'Updated_Date' THEN r.Updated_Date END IS NULL) AS null_watermark_count
FROM (SELECT DISTINCT datasource, tablename, watermark FROM load_config WHERE loadtype = 'Incremental') c
JOIN (
  SELECT 'dbo.transactions' AS tablename, datasource, ModifiedDate, CAST(NULL AS DATE) AS Updated_Date FROM emr_transactions
  UNION ALL SELECT 'dbo.encounters', datasource, ModifiedDate, NULL FROM emr_encounters
  UNION ALL SELECT 'dbo.patients', datasource, ModifiedDate, Updated_Date FROM emr_patients
) r ON r.tablename = c.tablename AND r.datasource = c.datasource
GROUP BY c.datasource, c.tablename
