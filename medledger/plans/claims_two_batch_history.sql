-- Reference result of the claims two batch history job (DuckDB, over the raw tables).
WITH claims_tagged AS (
  SELECT *, CASE WHEN contains(source_file, 'hospital1') THEN 'hosa'
                   WHEN contains(source_file, 'hospital2') THEN 'hosb' END AS datasource
  FROM claims_landing
),
clm_shaped AS (
  SELECT ClaimID || '-' || datasource AS ClaimID, ClaimID AS SRC_ClaimID, TransactionID, PatientID, EncounterID,
         ProviderID, DeptID, (CASE WHEN regexp_full_match(trim(ServiceDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ServiceDate) AS DATE) END) AS ServiceDate, (CASE WHEN regexp_full_match(trim(ClaimDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ClaimDate) AS DATE) END) AS ClaimDate, PayorID,
         ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay,
         (CASE WHEN regexp_full_match(trim(InsertDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(InsertDate) AS DATE) END) AS SRC_InsertDate, (CASE WHEN regexp_full_match(trim(ModifiedDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ModifiedDate) AS DATE) END) AS SRC_ModifiedDate, datasource,
         (ClaimID IS NULL OR TransactionID IS NULL OR PatientID IS NULL OR (CASE WHEN regexp_full_match(trim(ServiceDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ServiceDate) AS DATE) END) IS NULL) AS is_quarantined
  FROM claims_tagged
),
clm_b1 AS (SELECT * FROM clm_shaped WHERE SRC_ModifiedDate IS NULL OR SRC_ModifiedDate < DATE '2025-01-01'),
clm_b2 AS (SELECT * FROM clm_shaped WHERE SRC_ModifiedDate >= DATE '2025-01-01'),
clm_r1 AS (
  SELECT ClaimID, SRC_ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined FROM (SELECT *, row_number() OVER (PARTITION BY ClaimID ORDER BY (SRC_ModifiedDate IS NOT NULL) DESC, SRC_ModifiedDate DESC, ((CASE WHEN ClaimID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_ClaimID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TransactionID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PatientID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN EncounterID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProviderID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN DeptID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ServiceDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ClaimDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PayorID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ClaimAmount IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PaidAmount IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ClaimStatus IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PayorType IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Deductible IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Coinsurance IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Copay IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_InsertDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_ModifiedDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN datasource IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, ClaimID DESC NULLS LAST, SRC_ClaimID DESC NULLS LAST, TransactionID DESC NULLS LAST, PatientID DESC NULLS LAST, EncounterID DESC NULLS LAST, ProviderID DESC NULLS LAST, DeptID DESC NULLS LAST, ServiceDate DESC NULLS LAST, ClaimDate DESC NULLS LAST, PayorID DESC NULLS LAST, ClaimAmount DESC NULLS LAST, PaidAmount DESC NULLS LAST, ClaimStatus DESC NULLS LAST, PayorType DESC NULLS LAST, Deductible DESC NULLS LAST, Coinsurance DESC NULLS LAST, Copay DESC NULLS LAST, SRC_InsertDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
                    FROM clm_b1 WHERE ClaimID IS NOT NULL) WHERE _rn = 1
),
clm_n1 AS (SELECT DISTINCT ClaimID, SRC_ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined FROM clm_b1 WHERE ClaimID IS NULL),
clm_r2 AS (
  SELECT ClaimID, SRC_ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined FROM (SELECT *, row_number() OVER (PARTITION BY ClaimID ORDER BY (SRC_ModifiedDate IS NOT NULL) DESC, SRC_ModifiedDate DESC, ((CASE WHEN ClaimID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_ClaimID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TransactionID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PatientID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN EncounterID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProviderID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN DeptID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ServiceDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ClaimDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PayorID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ClaimAmount IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PaidAmount IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ClaimStatus IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PayorType IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Deductible IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Coinsurance IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Copay IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_InsertDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_ModifiedDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN datasource IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, ClaimID DESC NULLS LAST, SRC_ClaimID DESC NULLS LAST, TransactionID DESC NULLS LAST, PatientID DESC NULLS LAST, EncounterID DESC NULLS LAST, ProviderID DESC NULLS LAST, DeptID DESC NULLS LAST, ServiceDate DESC NULLS LAST, ClaimDate DESC NULLS LAST, PayorID DESC NULLS LAST, ClaimAmount DESC NULLS LAST, PaidAmount DESC NULLS LAST, ClaimStatus DESC NULLS LAST, PayorType DESC NULLS LAST, Deductible DESC NULLS LAST, Coinsurance DESC NULLS LAST, Copay DESC NULLS LAST, SRC_InsertDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
                    FROM clm_b2 WHERE ClaimID IS NOT NULL) WHERE _rn = 1
),
clm_n2 AS (SELECT DISTINCT ClaimID, SRC_ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined FROM clm_b2 WHERE ClaimID IS NULL),
clm_j AS (
  SELECT t.ClaimID AS _tk, b.ClaimID AS _bk, (t.SRC_ClaimID IS DISTINCT FROM b.SRC_ClaimID OR t.TransactionID IS DISTINCT FROM b.TransactionID OR t.PatientID IS DISTINCT FROM b.PatientID OR t.EncounterID IS DISTINCT FROM b.EncounterID OR t.ProviderID IS DISTINCT FROM b.ProviderID OR t.DeptID IS DISTINCT FROM b.DeptID OR t.ServiceDate IS DISTINCT FROM b.ServiceDate OR t.ClaimDate IS DISTINCT FROM b.ClaimDate OR t.PayorID IS DISTINCT FROM b.PayorID OR t.ClaimAmount IS DISTINCT FROM b.ClaimAmount OR t.PaidAmount IS DISTINCT FROM b.PaidAmount OR t.ClaimStatus IS DISTINCT FROM b.ClaimStatus OR t.PayorType IS DISTINCT FROM b.PayorType OR t.Deductible IS DISTINCT FROM b.Deductible OR t.Coinsurance IS DISTINCT FROM b.Coinsurance OR t.Copay IS DISTINCT FROM b.Copay OR t.SRC_InsertDate IS DISTINCT FROM b.SRC_InsertDate OR t.SRC_ModifiedDate IS DISTINCT FROM b.SRC_ModifiedDate OR t.datasource IS DISTINCT FROM b.datasource OR t.is_quarantined IS DISTINCT FROM b.is_quarantined) AS _changed,
         t.ClaimID AS t_ClaimID, t.SRC_ClaimID AS t_SRC_ClaimID, t.TransactionID AS t_TransactionID, t.PatientID AS t_PatientID, t.EncounterID AS t_EncounterID, t.ProviderID AS t_ProviderID, t.DeptID AS t_DeptID, t.ServiceDate AS t_ServiceDate, t.ClaimDate AS t_ClaimDate, t.PayorID AS t_PayorID, t.ClaimAmount AS t_ClaimAmount, t.PaidAmount AS t_PaidAmount, t.ClaimStatus AS t_ClaimStatus, t.PayorType AS t_PayorType, t.Deductible AS t_Deductible, t.Coinsurance AS t_Coinsurance, t.Copay AS t_Copay, t.SRC_InsertDate AS t_SRC_InsertDate, t.SRC_ModifiedDate AS t_SRC_ModifiedDate, t.datasource AS t_datasource, t.is_quarantined AS t_is_quarantined, b.ClaimID AS b_ClaimID, b.SRC_ClaimID AS b_SRC_ClaimID, b.TransactionID AS b_TransactionID, b.PatientID AS b_PatientID, b.EncounterID AS b_EncounterID, b.ProviderID AS b_ProviderID, b.DeptID AS b_DeptID, b.ServiceDate AS b_ServiceDate, b.ClaimDate AS b_ClaimDate, b.PayorID AS b_PayorID, b.ClaimAmount AS b_ClaimAmount, b.PaidAmount AS b_PaidAmount, b.ClaimStatus AS b_ClaimStatus, b.PayorType AS b_PayorType, b.Deductible AS b_Deductible, b.Coinsurance AS b_Coinsurance, b.Copay AS b_Copay, b.SRC_InsertDate AS b_SRC_InsertDate, b.SRC_ModifiedDate AS b_SRC_ModifiedDate, b.datasource AS b_datasource, b.is_quarantined AS b_is_quarantined
  FROM clm_r1 t FULL OUTER JOIN clm_r2 b ON t.ClaimID = b.ClaimID
),
clm_hist AS (
  SELECT t_ClaimID AS ClaimID, t_SRC_ClaimID AS SRC_ClaimID, t_TransactionID AS TransactionID, t_PatientID AS PatientID, t_EncounterID AS EncounterID, t_ProviderID AS ProviderID, t_DeptID AS DeptID, t_ServiceDate AS ServiceDate, t_ClaimDate AS ClaimDate, t_PayorID AS PayorID, t_ClaimAmount AS ClaimAmount, t_PaidAmount AS PaidAmount, t_ClaimStatus AS ClaimStatus, t_PayorType AS PayorType, t_Deductible AS Deductible, t_Coinsurance AS Coinsurance, t_Copay AS Copay, t_SRC_InsertDate AS SRC_InsertDate, t_SRC_ModifiedDate AS SRC_ModifiedDate, t_datasource AS datasource, t_is_quarantined AS is_quarantined, TIMESTAMP '2025-01-01 00:00:00' AS audit_insertdate, TIMESTAMP '2025-01-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM clm_j WHERE _tk IS NOT NULL AND (_bk IS NULL OR NOT _changed)
  UNION ALL
  SELECT t_ClaimID, t_SRC_ClaimID, t_TransactionID, t_PatientID, t_EncounterID, t_ProviderID, t_DeptID, t_ServiceDate, t_ClaimDate, t_PayorID, t_ClaimAmount, t_PaidAmount, t_ClaimStatus, t_PayorType, t_Deductible, t_Coinsurance, t_Copay, t_SRC_InsertDate, t_SRC_ModifiedDate, t_datasource, t_is_quarantined, TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', false FROM clm_j WHERE _tk IS NOT NULL AND _bk IS NOT NULL AND _changed
  UNION ALL
  SELECT b_ClaimID, b_SRC_ClaimID, b_TransactionID, b_PatientID, b_EncounterID, b_ProviderID, b_DeptID, b_ServiceDate, b_ClaimDate, b_PayorID, b_ClaimAmount, b_PaidAmount, b_ClaimStatus, b_PayorType, b_Deductible, b_Coinsurance, b_Copay, b_SRC_InsertDate, b_SRC_ModifiedDate, b_datasource, b_is_quarantined, TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', true FROM clm_j WHERE _bk IS NOT NULL AND (_tk IS NULL OR _changed)
  UNION ALL
  SELECT ClaimID, SRC_ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00', true FROM clm_n1
  UNION ALL
  SELECT ClaimID, SRC_ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', true FROM clm_n2 n WHERE NOT EXISTS (SELECT 1 FROM clm_n1 s WHERE s.ClaimID IS NOT DISTINCT FROM n.ClaimID AND s.SRC_ClaimID IS NOT DISTINCT FROM n.SRC_ClaimID AND s.TransactionID IS NOT DISTINCT FROM n.TransactionID AND s.PatientID IS NOT DISTINCT FROM n.PatientID AND s.EncounterID IS NOT DISTINCT FROM n.EncounterID AND s.ProviderID IS NOT DISTINCT FROM n.ProviderID AND s.DeptID IS NOT DISTINCT FROM n.DeptID AND s.ServiceDate IS NOT DISTINCT FROM n.ServiceDate AND s.ClaimDate IS NOT DISTINCT FROM n.ClaimDate AND s.PayorID IS NOT DISTINCT FROM n.PayorID AND s.ClaimAmount IS NOT DISTINCT FROM n.ClaimAmount AND s.PaidAmount IS NOT DISTINCT FROM n.PaidAmount AND s.ClaimStatus IS NOT DISTINCT FROM n.ClaimStatus AND s.PayorType IS NOT DISTINCT FROM n.PayorType AND s.Deductible IS NOT DISTINCT FROM n.Deductible AND s.Coinsurance IS NOT DISTINCT FROM n.Coinsurance AND s.Copay IS NOT DISTINCT FROM n.Copay AND s.SRC_InsertDate IS NOT DISTINCT FROM n.SRC_InsertDate AND s.SRC_ModifiedDate IS NOT DISTINCT FROM n.SRC_ModifiedDate AND s.datasource IS NOT DISTINCT FROM n.datasource AND s.is_quarantined IS NOT DISTINCT FROM n.is_quarantined)
)
SELECT * FROM clm_hist
