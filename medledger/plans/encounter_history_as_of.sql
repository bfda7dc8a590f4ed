-- Reference result of the encounter history as of job (DuckDB, over the raw tables).
WITH enc_shaped AS (
  SELECT EncounterID || '-' || datasource AS EncounterID, EncounterID AS SRC_EncounterID, PatientID,
         EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode,
         InsertedDate AS SRC_InsertedDate, ModifiedDate AS SRC_ModifiedDate, datasource,
         (EncounterID IS NULL OR PatientID IS NULL) AS is_quarantined
  FROM emr_encounters
),
enc_b1 AS (SELECT * FROM enc_shaped WHERE SRC_ModifiedDate IS NULL OR SRC_ModifiedDate < DATE '2024-07-01'),
enc_b2 AS (SELECT * FROM enc_shaped WHERE SRC_ModifiedDate >= DATE '2024-07-01'),
enc_r1 AS (
  SELECT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined FROM (SELECT *, row_number() OVER (PARTITION BY EncounterID ORDER BY (SRC_ModifiedDate IS NOT NULL) DESC, SRC_ModifiedDate DESC, ((CASE WHEN EncounterID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_EncounterID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PatientID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN EncounterDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN EncounterType IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProviderID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN DepartmentID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProcedureCode IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_InsertedDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_ModifiedDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN datasource IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, EncounterID DESC NULLS LAST, SRC_EncounterID DESC NULLS LAST, PatientID DESC NULLS LAST, EncounterDate DESC NULLS LAST, EncounterType DESC NULLS LAST, ProviderID DESC NULLS LAST, DepartmentID DESC NULLS LAST, ProcedureCode DESC NULLS LAST, SRC_InsertedDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
                    FROM enc_b1 WHERE EncounterID IS NOT NULL) WHERE _rn = 1
),
enc_n1 AS (SELECT DISTINCT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined FROM enc_b1 WHERE EncounterID IS NULL),
enc_r2 AS (
  SELECT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined FROM (SELECT *, row_number() OVER (PARTITION BY EncounterID ORDER BY (SRC_ModifiedDate IS NOT NULL) DESC, SRC_ModifiedDate DESC, ((CASE WHEN EncounterID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_EncounterID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PatientID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN EncounterDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN EncounterType IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProviderID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN DepartmentID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProcedureCode IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_InsertedDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_ModifiedDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN datasource IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, EncounterID DESC NULLS LAST, SRC_EncounterID DESC NULLS LAST, PatientID DESC NULLS LAST, EncounterDate DESC NULLS LAST, EncounterType DESC NULLS LAST, ProviderID DESC NULLS LAST, DepartmentID DESC NULLS LAST, ProcedureCode DESC NULLS LAST, SRC_InsertedDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
                    FROM enc_b2 WHERE EncounterID IS NOT NULL) WHERE _rn = 1
),
enc_n2 AS (SELECT DISTINCT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined FROM enc_b2 WHERE EncounterID IS NULL),
enc_j AS (
  SELECT t.EncounterID AS _tk, b.EncounterID AS _bk, (t.SRC_EncounterID IS DISTINCT FROM b.SRC_EncounterID OR t.PatientID IS DISTINCT FROM b.PatientID OR t.EncounterDate IS DISTINCT FROM b.EncounterDate OR t.EncounterType IS DISTINCT FROM b.EncounterType OR t.ProviderID IS DISTINCT FROM b.ProviderID OR t.DepartmentID IS DISTINCT FROM b.DepartmentID OR t.ProcedureCode IS DISTINCT FROM b.ProcedureCode OR t.SRC_InsertedDate IS DISTINCT FROM b.SRC_InsertedDate OR t.SRC_ModifiedDate IS DISTINCT FROM b.SRC_ModifiedDate OR t.datasource IS DISTINCT FROM b.datasource OR t.is_quarantined IS DISTINCT FROM b.is_quarantined) AS _changed,
         t.EncounterID AS t_EncounterID, t.SRC_EncounterID AS t_SRC_EncounterID, t.PatientID AS t_PatientID, t.EncounterDate AS t_EncounterDate, t.EncounterType AS t_EncounterType, t.ProviderID AS t_ProviderID, t.DepartmentID AS t_DepartmentID, t.ProcedureCode AS t_ProcedureCode, t.SRC_InsertedDate AS t_SRC_InsertedDate, t.SRC_ModifiedDate AS t_SRC_ModifiedDate, t.datasource AS t_datasource, t.is_quarantined AS t_is_quarantined, b.EncounterID AS b_EncounterID, b.SRC_EncounterID AS b_SRC_EncounterID, b.PatientID AS b_PatientID, b.EncounterDate AS b_EncounterDate, b.EncounterType AS b_EncounterType, b.ProviderID AS b_ProviderID, b.DepartmentID AS b_DepartmentID, b.ProcedureCode AS b_ProcedureCode, b.SRC_InsertedDate AS b_SRC_InsertedDate, b.SRC_ModifiedDate AS b_SRC_ModifiedDate, b.datasource AS b_datasource, b.is_quarantined AS b_is_quarantined
  FROM enc_r1 t FULL OUTER JOIN enc_r2 b ON t.EncounterID = b.EncounterID
),
enc_hist AS (
  SELECT t_EncounterID AS EncounterID, t_SRC_EncounterID AS SRC_EncounterID, t_PatientID AS PatientID, t_EncounterDate AS EncounterDate, t_EncounterType AS EncounterType, t_ProviderID AS ProviderID, t_DepartmentID AS DepartmentID, t_ProcedureCode AS ProcedureCode, t_SRC_InsertedDate AS SRC_InsertedDate, t_SRC_ModifiedDate AS SRC_ModifiedDate, t_datasource AS datasource, t_is_quarantined AS is_quarantined, TIMESTAMP '2024-07-01 00:00:00' AS audit_insertdate, TIMESTAMP '2024-07-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM enc_j WHERE _tk IS NOT NULL AND (_bk IS NULL OR NOT _changed)
  UNION ALL
  SELECT t_EncounterID, t_SRC_EncounterID, t_PatientID, t_EncounterDate, t_EncounterType, t_ProviderID, t_DepartmentID, t_ProcedureCode, t_SRC_InsertedDate, t_SRC_ModifiedDate, t_datasource, t_is_quarantined, TIMESTAMP '2024-07-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', false FROM enc_j WHERE _tk IS NOT NULL AND _bk IS NOT NULL AND _changed
  UNION ALL
  SELECT b_EncounterID, b_SRC_EncounterID, b_PatientID, b_EncounterDate, b_EncounterType, b_ProviderID, b_DepartmentID, b_ProcedureCode, b_SRC_InsertedDate, b_SRC_ModifiedDate, b_datasource, b_is_quarantined, TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', true FROM enc_j WHERE _bk IS NOT NULL AND (_tk IS NULL OR _changed)
  UNION ALL
  SELECT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMP '2024-07-01 00:00:00', TIMESTAMP '2024-07-01 00:00:00', true FROM enc_n1
  UNION ALL
  SELECT EncounterID, SRC_EncounterID, PatientID, EncounterDate, EncounterType, ProviderID, DepartmentID, ProcedureCode, SRC_InsertedDate, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', true FROM enc_n2 n WHERE NOT EXISTS (SELECT 1 FROM enc_n1 s WHERE s.EncounterID IS NOT DISTINCT FROM n.EncounterID AND s.SRC_EncounterID IS NOT DISTINCT FROM n.SRC_EncounterID AND s.PatientID IS NOT DISTINCT FROM n.PatientID AND s.EncounterDate IS NOT DISTINCT FROM n.EncounterDate AND s.EncounterType IS NOT DISTINCT FROM n.EncounterType AND s.ProviderID IS NOT DISTINCT FROM n.ProviderID AND s.DepartmentID IS NOT DISTINCT FROM n.DepartmentID AND s.ProcedureCode IS NOT DISTINCT FROM n.ProcedureCode AND s.SRC_InsertedDate IS NOT DISTINCT FROM n.SRC_InsertedDate AND s.SRC_ModifiedDate IS NOT DISTINCT FROM n.SRC_ModifiedDate AND s.datasource IS NOT DISTINCT FROM n.datasource AND s.is_quarantined IS NOT DISTINCT FROM n.is_quarantined)
)
SELECT * FROM enc_hist
WHERE audit_insertdate <= TIMESTAMP '2025-01-01 00:00:00'
  AND (is_current OR audit_modifieddate > TIMESTAMP '2025-01-01 00:00:00')
