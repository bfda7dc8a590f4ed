-- Reference result of the denial trend job (DuckDB, over the raw tables).
WITH sent AS (
  SELECT DISTINCT ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, PayorID, ClaimAmount, PaidAmount,
         lower(trim(ClaimStatus)) AS status, ClaimStatus, PayorType, Deductible, Coinsurance, Copay,
         CASE WHEN contains(source_file, 'hospital1') THEN 'hosa' WHEN contains(source_file, 'hospital2') THEN 'hosb' END AS hospital,
         CASE WHEN regexp_full_match(trim(ServiceDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ServiceDate) AS DATE) END AS served,
         CASE WHEN regexp_full_match(trim(ClaimDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ClaimDate) AS DATE) END AS claimed,
         CASE WHEN regexp_full_match(trim(InsertDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(InsertDate) AS DATE) END AS inserted,
         CASE WHEN regexp_full_match(trim(ModifiedDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ModifiedDate) AS DATE) END AS modified
  FROM claims_landing
),
months AS (
  SELECT PayorID, date_trunc('month', claimed) AS month, COUNT(*) AS claim_versions,
         COUNT(*) FILTER (WHERE status IN ('denied', 'rejected')) AS denied_versions
  FROM sent
  WHERE ClaimID IS NOT NULL AND TransactionID IS NOT NULL AND PatientID IS NOT NULL AND served IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.PayorID, strftime(m.month, '%Y%m') AS YYYYMM, m.claim_versions, m.denied_versions,
       m.denied_versions / m.claim_versions AS denial_rate,
       p.denied_versions / p.claim_versions AS previous_denial_rate
FROM months m LEFT JOIN months p
  ON p.PayorID IS NOT DISTINCT FROM m.PayorID AND p.month + INTERVAL 1 MONTH = m.month
