-- Reference result of the encounters by provider month job (DuckDB, over the raw tables).
WITH silver_enc_shaped AS (
  SELECT EncounterID || '-' || datasource AS EncounterID, EncounterID AS SRC_EncounterID, PatientID,
         EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode,
         InsertedDate AS SRC_InsertedDate, ModifiedDate AS SRC_ModifiedDate, datasource,
         (EncounterID IS NULL OR PatientID IS NULL) AS is_quarantined
  FROM emr_encounters
),
silver_enc_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY EncounterID ORDER BY (SRC_ModifiedDate IS NOT NULL) DESC, SRC_ModifiedDate DESC, ((CASE WHEN EncounterID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_EncounterID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PatientID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN EncounterDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN EncounterType IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProviderID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN DepartmentID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProcedureCode IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_InsertedDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_ModifiedDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN datasource IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, EncounterID DESC NULLS LAST, SRC_EncounterID DESC NULLS LAST, PatientID DESC NULLS LAST, EncounterDate DESC NULLS LAST, EncounterType DESC NULLS LAST, ProviderID DESC NULLS LAST, DepartmentID DESC NULLS LAST, ProcedureCode DESC NULLS LAST, SRC_InsertedDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
  FROM silver_enc_shaped WHERE EncounterID IS NOT NULL
),
silver_enc AS (
  SELECT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMP '2025-07-01 00:00:00' AS audit_insertdate, TIMESTAMP '2025-07-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM silver_enc_ranked WHERE _rn = 1
  UNION ALL
  SELECT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMP '2025-07-01 00:00:00' AS audit_insertdate, TIMESTAMP '2025-07-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM (SELECT DISTINCT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined FROM silver_enc_shaped WHERE EncounterID IS NULL)
)
SELECT (CASE WHEN datasource = 'hos-a' THEN 'H1-' ELSE 'H2-' END) || ProviderID AS provider_key,
       strftime(EncounterDate, '%Y%m') AS YYYYMM, EncounterType, COUNT(*) AS encounter_count, COUNT(DISTINCT PatientID) AS patient_count
FROM silver_enc WHERE is_current AND NOT is_quarantined GROUP BY 1, 2, 3
