-- Reference result of the billing fact by service month after two loads (DuckDB, over the raw tables).
WITH tx_shaped AS (
  SELECT TransactionID || '-' || datasource AS TransactionID, TransactionID AS SRC_TransactionID,
         EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount,
         AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID,
         MedicareID, InsertDate AS SRC_InsertDate, ModifiedDate AS SRC_ModifiedDate, datasource,
         (EncounterID IS NULL OR PatientID IS NULL OR TransactionID IS NULL OR VisitDate IS NULL) AS is_quarantined
  FROM emr_transactions
),
tx_b1 AS (SELECT * FROM tx_shaped WHERE SRC_ModifiedDate IS NULL OR SRC_ModifiedDate < DATE '2024-07-01'),
tx_b2 AS (SELECT * FROM tx_shaped WHERE SRC_ModifiedDate >= DATE '2024-07-01'),
tx_r1 AS (
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined FROM (SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY (SRC_ModifiedDate IS NOT NULL) DESC, SRC_ModifiedDate DESC, ((CASE WHEN TransactionID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_TransactionID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN EncounterID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PatientID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProviderID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN DeptID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN VisitDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ServiceDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PaidDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN VisitType IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Amount IS NULL THEN 1 ELSE 0 END) + (CASE WHEN AmountType IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PaidAmount IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ClaimID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PayorID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProcedureCode IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ICDCode IS NULL THEN 1 ELSE 0 END) + (CASE WHEN LineOfBusiness IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MedicaidID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MedicareID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_InsertDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_ModifiedDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN datasource IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, TransactionID DESC NULLS LAST, SRC_TransactionID DESC NULLS LAST, EncounterID DESC NULLS LAST, PatientID DESC NULLS LAST, ProviderID DESC NULLS LAST, DeptID DESC NULLS LAST, VisitDate DESC NULLS LAST, ServiceDate DESC NULLS LAST, PaidDate DESC NULLS LAST, VisitType DESC NULLS LAST, Amount DESC NULLS LAST, AmountType DESC NULLS LAST, PaidAmount DESC NULLS LAST, ClaimID DESC NULLS LAST, PayorID DESC NULLS LAST, ProcedureCode DESC NULLS LAST, ICDCode DESC NULLS LAST, LineOfBusiness DESC NULLS LAST, MedicaidID DESC NULLS LAST, MedicareID DESC NULLS LAST, SRC_InsertDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
                    FROM tx_b1 WHERE TransactionID IS NOT NULL) WHERE _rn = 1
),
tx_n1 AS (SELECT DISTINCT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined FROM tx_b1 WHERE TransactionID IS NULL),
tx_r2 AS (
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined FROM (SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY (SRC_ModifiedDate IS NOT NULL) DESC, SRC_ModifiedDate DESC, ((CASE WHEN TransactionID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_TransactionID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN EncounterID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PatientID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProviderID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN DeptID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN VisitDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ServiceDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PaidDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN VisitType IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Amount IS NULL THEN 1 ELSE 0 END) + (CASE WHEN AmountType IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PaidAmount IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ClaimID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PayorID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProcedureCode IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ICDCode IS NULL THEN 1 ELSE 0 END) + (CASE WHEN LineOfBusiness IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MedicaidID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MedicareID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_InsertDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_ModifiedDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN datasource IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, TransactionID DESC NULLS LAST, SRC_TransactionID DESC NULLS LAST, EncounterID DESC NULLS LAST, PatientID DESC NULLS LAST, ProviderID DESC NULLS LAST, DeptID DESC NULLS LAST, VisitDate DESC NULLS LAST, ServiceDate DESC NULLS LAST, PaidDate DESC NULLS LAST, VisitType DESC NULLS LAST, Amount DESC NULLS LAST, AmountType DESC NULLS LAST, PaidAmount DESC NULLS LAST, ClaimID DESC NULLS LAST, PayorID DESC NULLS LAST, ProcedureCode DESC NULLS LAST, ICDCode DESC NULLS LAST, LineOfBusiness DESC NULLS LAST, MedicaidID DESC NULLS LAST, MedicareID DESC NULLS LAST, SRC_InsertDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
                    FROM tx_b2 WHERE TransactionID IS NOT NULL) WHERE _rn = 1
),
tx_n2 AS (SELECT DISTINCT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined FROM tx_b2 WHERE TransactionID IS NULL),
tx_j AS (
  SELECT t.TransactionID AS _tk, b.TransactionID AS _bk, (t.SRC_TransactionID IS DISTINCT FROM b.SRC_TransactionID OR t.EncounterID IS DISTINCT FROM b.EncounterID OR t.PatientID IS DISTINCT FROM b.PatientID OR t.ProviderID IS DISTINCT FROM b.ProviderID OR t.DeptID IS DISTINCT FROM b.DeptID OR t.VisitDate IS DISTINCT FROM b.VisitDate OR t.ServiceDate IS DISTINCT FROM b.ServiceDate OR t.PaidDate IS DISTINCT FROM b.PaidDate OR t.VisitType IS DISTINCT FROM b.VisitType OR t.Amount IS DISTINCT FROM b.Amount OR t.AmountType IS DISTINCT FROM b.AmountType OR t.PaidAmount IS DISTINCT FROM b.PaidAmount OR t.ClaimID IS DISTINCT FROM b.ClaimID OR t.PayorID IS DISTINCT FROM b.PayorID OR t.ProcedureCode IS DISTINCT FROM b.ProcedureCode OR t.ICDCode IS DISTINCT FROM b.ICDCode OR t.LineOfBusiness IS DISTINCT FROM b.LineOfBusiness OR t.MedicaidID IS DISTINCT FROM b.MedicaidID OR t.MedicareID IS DISTINCT FROM b.MedicareID OR t.SRC_InsertDate IS DISTINCT FROM b.SRC_InsertDate OR t.SRC_ModifiedDate IS DISTINCT FROM b.SRC_ModifiedDate OR t.datasource IS DISTINCT FROM b.datasource OR t.is_quarantined IS DISTINCT FROM b.is_quarantined) AS _changed,
         t.TransactionID AS t_TransactionID, t.SRC_TransactionID AS t_SRC_TransactionID, t.EncounterID AS t_EncounterID, t.PatientID AS t_PatientID, t.ProviderID AS t_ProviderID, t.DeptID AS t_DeptID, t.VisitDate AS t_VisitDate, t.ServiceDate AS t_ServiceDate, t.PaidDate AS t_PaidDate, t.VisitType AS t_VisitType, t.Amount AS t_Amount, t.AmountType AS t_AmountType, t.PaidAmount AS t_PaidAmount, t.ClaimID AS t_ClaimID, t.PayorID AS t_PayorID, t.ProcedureCode AS t_ProcedureCode, t.ICDCode AS t_ICDCode, t.LineOfBusiness AS t_LineOfBusiness, t.MedicaidID AS t_MedicaidID, t.MedicareID AS t_MedicareID, t.SRC_InsertDate AS t_SRC_InsertDate, t.SRC_ModifiedDate AS t_SRC_ModifiedDate, t.datasource AS t_datasource, t.is_quarantined AS t_is_quarantined, b.TransactionID AS b_TransactionID, b.SRC_TransactionID AS b_SRC_TransactionID, b.EncounterID AS b_EncounterID, b.PatientID AS b_PatientID, b.ProviderID AS b_ProviderID, b.DeptID AS b_DeptID, b.VisitDate AS b_VisitDate, b.ServiceDate AS b_ServiceDate, b.PaidDate AS b_PaidDate, b.VisitType AS b_VisitType, b.Amount AS b_Amount, b.AmountType AS b_AmountType, b.PaidAmount AS b_PaidAmount, b.ClaimID AS b_ClaimID, b.PayorID AS b_PayorID, b.ProcedureCode AS b_ProcedureCode, b.ICDCode AS b_ICDCode, b.LineOfBusiness AS b_LineOfBusiness, b.MedicaidID AS b_MedicaidID, b.MedicareID AS b_MedicareID, b.SRC_InsertDate AS b_SRC_InsertDate, b.SRC_ModifiedDate AS b_SRC_ModifiedDate, b.datasource AS b_datasource, b.is_quarantined AS b_is_quarantined
  FROM tx_r1 t FULL OUTER JOIN tx_r2 b ON t.TransactionID = b.TransactionID
),
tx_hist AS (
  SELECT t_TransactionID AS TransactionID, t_SRC_TransactionID AS SRC_TransactionID, t_EncounterID AS EncounterID, t_PatientID AS PatientID, t_ProviderID AS ProviderID, t_DeptID AS DeptID, t_VisitDate AS VisitDate, t_ServiceDate AS ServiceDate, t_PaidDate AS PaidDate, t_VisitType AS VisitType, t_Amount AS Amount, t_AmountType AS AmountType, t_PaidAmount AS PaidAmount, t_ClaimID AS ClaimID, t_PayorID AS PayorID, t_ProcedureCode AS ProcedureCode, t_ICDCode AS ICDCode, t_LineOfBusiness AS LineOfBusiness, t_MedicaidID AS MedicaidID, t_MedicareID AS MedicareID, t_SRC_InsertDate AS SRC_InsertDate, t_SRC_ModifiedDate AS SRC_ModifiedDate, t_datasource AS datasource, t_is_quarantined AS is_quarantined, TIMESTAMP '2024-07-01 00:00:00' AS audit_insertdate, TIMESTAMP '2024-07-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM tx_j WHERE _tk IS NOT NULL AND (_bk IS NULL OR NOT _changed)
  UNION ALL
  SELECT t_TransactionID, t_SRC_TransactionID, t_EncounterID, t_PatientID, t_ProviderID, t_DeptID, t_VisitDate, t_ServiceDate, t_PaidDate, t_VisitType, t_Amount, t_AmountType, t_PaidAmount, t_ClaimID, t_PayorID, t_ProcedureCode, t_ICDCode, t_LineOfBusiness, t_MedicaidID, t_MedicareID, t_SRC_InsertDate, t_SRC_ModifiedDate, t_datasource, t_is_quarantined, TIMESTAMP '2024-07-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', false FROM tx_j WHERE _tk IS NOT NULL AND _bk IS NOT NULL AND _changed
  UNION ALL
  SELECT b_TransactionID, b_SRC_TransactionID, b_EncounterID, b_PatientID, b_ProviderID, b_DeptID, b_VisitDate, b_ServiceDate, b_PaidDate, b_VisitType, b_Amount, b_AmountType, b_PaidAmount, b_ClaimID, b_PayorID, b_ProcedureCode, b_ICDCode, b_LineOfBusiness, b_MedicaidID, b_MedicareID, b_SRC_InsertDate, b_SRC_ModifiedDate, b_datasource, b_is_quarantined, TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', true FROM tx_j WHERE _bk IS NOT NULL AND (_tk IS NULL OR _changed)
  UNION ALL
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMP '2024-07-01 00:00:00', TIMESTAMP '2024-07-01 00:00:00', true FROM tx_n1
  UNION ALL
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', true FROM tx_n2 n WHERE NOT EXISTS (SELECT 1 FROM tx_n1 s WHERE s.TransactionID IS NOT DISTINCT FROM n.TransactionID AND s.SRC_TransactionID IS NOT DISTINCT FROM n.SRC_TransactionID AND s.EncounterID IS NOT DISTINCT FROM n.EncounterID AND s.PatientID IS NOT DISTINCT FROM n.PatientID AND s.ProviderID IS NOT DISTINCT FROM n.ProviderID AND s.DeptID IS NOT DISTINCT FROM n.DeptID AND s.VisitDate IS NOT DISTINCT FROM n.VisitDate AND s.ServiceDate IS NOT DISTINCT FROM n.ServiceDate AND s.PaidDate IS NOT DISTINCT FROM n.PaidDate AND s.VisitType IS NOT DISTINCT FROM n.VisitType AND s.Amount IS NOT DISTINCT FROM n.Amount AND s.AmountType IS NOT DISTINCT FROM n.AmountType AND s.PaidAmount IS NOT DISTINCT FROM n.PaidAmount AND s.ClaimID IS NOT DISTINCT FROM n.ClaimID AND s.PayorID IS NOT DISTINCT FROM n.PayorID AND s.ProcedureCode IS NOT DISTINCT FROM n.ProcedureCode AND s.ICDCode IS NOT DISTINCT FROM n.ICDCode AND s.LineOfBusiness IS NOT DISTINCT FROM n.LineOfBusiness AND s.MedicaidID IS NOT DISTINCT FROM n.MedicaidID AND s.MedicareID IS NOT DISTINCT FROM n.MedicareID AND s.SRC_InsertDate IS NOT DISTINCT FROM n.SRC_InsertDate AND s.SRC_ModifiedDate IS NOT DISTINCT FROM n.SRC_ModifiedDate AND s.datasource IS NOT DISTINCT FROM n.datasource AND s.is_quarantined IS NOT DISTINCT FROM n.is_quarantined)
),
versions AS (SELECT *, coalesce(strftime(ServiceDate, '%Y%m'), 'undated') AS service_month FROM tx_hist),
changed AS (SELECT DISTINCT service_month FROM versions WHERE NOT is_current OR audit_insertdate = TIMESTAMP '2025-07-01 00:00:00')
SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID || '-' || datasource AS FK_PatientID,
         (CASE WHEN datasource = 'hos-a' THEN 'H1-' ELSE 'H2-' END) || ProviderID AS FK_ProviderID,
         DeptID || '-' || datasource AS FK_DeptID, ICDCode, CAST(ProcedureCode AS VARCHAR) AS ProcedureCode,
         VisitType, ServiceDate, PaidDate, Amount, PaidAmount, AmountType, ClaimID, datasource,
         CASE WHEN service_month IN (SELECT service_month FROM changed) THEN TIMESTAMP '2025-07-01 00:00:00'
              ELSE TIMESTAMP '2024-07-01 00:00:00' END AS refreshed_at,
         service_month
FROM versions WHERE is_current AND NOT is_quarantined
