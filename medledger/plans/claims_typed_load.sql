-- Reference result of the typed claims load (DuckDB, over the raw tables).
WITH bare AS (
  SELECT *,
         regexp_replace(ServiceDate, '^\s+|\s+$', '', 'g') AS t_ServiceDate,
         regexp_replace(ClaimDate, '^\s+|\s+$', '', 'g') AS t_ClaimDate,
         regexp_replace(ClaimAmount, '^\s+|\s+$', '', 'g') AS t_ClaimAmount,
         regexp_replace(PaidAmount, '^\s+|\s+$', '', 'g') AS t_PaidAmount,
         regexp_replace(Deductible, '^\s+|\s+$', '', 'g') AS t_Deductible,
         regexp_replace(Coinsurance, '^\s+|\s+$', '', 'g') AS t_Coinsurance,
         regexp_replace(Copay, '^\s+|\s+$', '', 'g') AS t_Copay,
         regexp_replace(InsertDate, '^\s+|\s+$', '', 'g') AS t_InsertDate,
         regexp_replace(ModifiedDate, '^\s+|\s+$', '', 'g') AS t_ModifiedDate
  FROM claims_landing
),
read AS (
  SELECT *,
         CASE WHEN regexp_full_match(t_ServiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_ServiceDate AS DATE) END AS v_ServiceDate,
         CASE WHEN regexp_full_match(t_ClaimDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_ClaimDate AS DATE) END AS v_ClaimDate,
         CASE WHEN regexp_full_match(t_ClaimAmount, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(t_ClaimAmount AS DOUBLE) END AS v_ClaimAmount,
         CASE WHEN regexp_full_match(t_PaidAmount, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(t_PaidAmount AS DOUBLE) END AS v_PaidAmount,
         CASE WHEN regexp_full_match(t_Deductible, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(t_Deductible AS DOUBLE) END AS v_Deductible,
         CASE WHEN regexp_full_match(t_Coinsurance, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(t_Coinsurance AS DOUBLE) END AS v_Coinsurance,
         CASE WHEN regexp_full_match(t_Copay, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(t_Copay AS DOUBLE) END AS v_Copay,
         CASE WHEN regexp_full_match(t_InsertDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_InsertDate AS DATE) END AS v_InsertDate,
         CASE WHEN regexp_full_match(t_ModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_ModifiedDate AS DATE) END AS v_ModifiedDate
  FROM bare
)
SELECT source_file, CASE WHEN contains(source_file, 'hospital1') THEN 'hosa' WHEN contains(source_file, 'hospital2') THEN 'hosb' END AS datasource,
       ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, v_ServiceDate AS ServiceDate, v_ClaimDate AS ClaimDate, PayorID, v_ClaimAmount AS ClaimAmount, v_PaidAmount AS PaidAmount, ClaimStatus, PayorType, v_Deductible AS Deductible, v_Coinsurance AS Coinsurance, v_Copay AS Copay, v_InsertDate AS InsertDate, v_ModifiedDate AS ModifiedDate,
       [c FOR c IN [
         CASE WHEN t_ServiceDate <> '' AND v_ServiceDate IS NULL THEN 'ServiceDate' END,
         CASE WHEN t_ClaimDate <> '' AND v_ClaimDate IS NULL THEN 'ClaimDate' END,
         CASE WHEN t_ClaimAmount <> '' AND v_ClaimAmount IS NULL THEN 'ClaimAmount' END,
         CASE WHEN t_PaidAmount <> '' AND v_PaidAmount IS NULL THEN 'PaidAmount' END,
         CASE WHEN t_Deductible <> '' AND v_Deductible IS NULL THEN 'Deductible' END,
         CASE WHEN t_Coinsurance <> '' AND v_Coinsurance IS NULL THEN 'Coinsurance' END,
         CASE WHEN t_Copay <> '' AND v_Copay IS NULL THEN 'Copay' END,
         CASE WHEN t_InsertDate <> '' AND v_InsertDate IS NULL THEN 'InsertDate' END,
         CASE WHEN t_ModifiedDate <> '' AND v_ModifiedDate IS NULL THEN 'ModifiedDate' END
       ] IF c IS NOT NULL] AS misfits
FROM read
