-- Reference result of the claim denials by payor job (DuckDB, over the raw tables).
WITH claims_tagged AS (
  SELECT *, CASE WHEN contains(source_file, 'hospital1') THEN 'hosa'
                   WHEN contains(source_file, 'hospital2') THEN 'hosb' END AS datasource
  FROM claims_landing
),
silver_claims_shaped AS (
  SELECT ClaimID || '-' || datasource AS ClaimID, ClaimID AS SRC_ClaimID, TransactionID, PatientID, EncounterID,
         ProviderID, DeptID, (CASE WHEN regexp_full_match(trim(ServiceDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ServiceDate) AS DATE) END) AS ServiceDate, (CASE WHEN regexp_full_match(trim(ClaimDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ClaimDate) AS DATE) END) AS ClaimDate, PayorID,
         ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay,
         (CASE WHEN regexp_full_match(trim(InsertDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(InsertDate) AS DATE) END) AS SRC_InsertDate, (CASE WHEN regexp_full_match(trim(ModifiedDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ModifiedDate) AS DATE) END) AS SRC_ModifiedDate, datasource,
         (ClaimID IS NULL OR TransactionID IS NULL OR PatientID IS NULL OR (CASE WHEN regexp_full_match(trim(ServiceDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ServiceDate) AS DATE) END) IS NULL) AS is_quarantined
  FROM claims_tagged
),
silver_claims_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ClaimID ORDER BY (SRC_ModifiedDate IS NOT NULL) DESC, SRC_ModifiedDate DESC, ((CASE WHEN ClaimID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_ClaimID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TransactionID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PatientID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN EncounterID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProviderID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN DeptID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ServiceDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ClaimDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PayorID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ClaimAmount IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PaidAmount IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ClaimStatus IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PayorType IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Deductible IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Coinsurance IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Copay IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_InsertDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_ModifiedDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN datasource IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, ClaimID DESC NULLS LAST, SRC_ClaimID DESC NULLS LAST, TransactionID DESC NULLS LAST, PatientID DESC NULLS LAST, EncounterID DESC NULLS LAST, ProviderID DESC NULLS LAST, DeptID DESC NULLS LAST, ServiceDate DESC NULLS LAST, ClaimDate DESC NULLS LAST, PayorID DESC NULLS LAST, ClaimAmount DESC NULLS LAST, PaidAmount DESC NULLS LAST, ClaimStatus DESC NULLS LAST, PayorType DESC NULLS LAST, Deductible DESC NULLS LAST, Coinsurance DESC NULLS LAST, Copay DESC NULLS LAST, SRC_InsertDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
  FROM silver_claims_shaped WHERE ClaimID IS NOT NULL
),
silver_claims AS (
  SELECT ClaimID, SRC_ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMP '2025-07-01 00:00:00' AS audit_insertdate, TIMESTAMP '2025-07-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM silver_claims_ranked WHERE _rn = 1
  UNION ALL
  SELECT ClaimID, SRC_ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMP '2025-07-01 00:00:00' AS audit_insertdate, TIMESTAMP '2025-07-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM (SELECT DISTINCT ClaimID, SRC_ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined FROM silver_claims_shaped WHERE ClaimID IS NULL)
)
SELECT PayorID, COUNT(*) AS claim_count,
       COUNT(*) FILTER (WHERE lower(trim(ClaimStatus)) IN ('denied', 'rejected')) AS denied_count,
       COUNT(*) FILTER (WHERE lower(trim(ClaimStatus)) IN ('paid', 'partially paid')) AS paid_count,
       COUNT(*) FILTER (WHERE lower(trim(ClaimStatus)) IN ('denied', 'rejected')) / COUNT(*) AS denial_rate
FROM silver_claims WHERE is_current AND NOT is_quarantined GROUP BY PayorID
