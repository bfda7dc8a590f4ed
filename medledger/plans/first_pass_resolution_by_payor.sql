-- Reference result of the first-pass resolution job (DuckDB, over the raw tables).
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
firsts AS (
  SELECT PayorID, status, TransactionID IS NULL OR PatientID IS NULL OR served IS NULL AS incomplete,
         row_number() OVER (PARTITION BY ClaimID, hospital ORDER BY modified NULLS FIRST,
           TransactionID IS NULL OR PatientID IS NULL OR served IS NULL, PayorID NULLS FIRST, status NULLS FIRST) AS place,
         COUNT(*) OVER (PARTITION BY ClaimID, hospital) AS times
  FROM sent WHERE ClaimID IS NOT NULL
)
SELECT PayorID, COUNT(*) AS claim_count,
       COUNT(*) FILTER (WHERE status IN ('paid', 'partially paid')) AS first_pass_paid_count,
       COUNT(*) FILTER (WHERE status IN ('denied', 'rejected')) AS first_pass_denied_count,
       COUNT(*) FILTER (WHERE times > 1) AS resubmitted_count,
       COUNT(*) FILTER (WHERE status IN ('paid', 'partially paid')) / COUNT(*) AS first_pass_rate
FROM firsts WHERE place = 1 AND NOT incomplete GROUP BY PayorID
