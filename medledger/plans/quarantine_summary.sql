-- Reference result of the quarantine summary job (DuckDB, over the raw tables).
WITH silver_tx_shaped AS (
  SELECT TransactionID || '-' || datasource AS TransactionID, TransactionID AS SRC_TransactionID,
         EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount,
         AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID,
         MedicareID, InsertDate AS SRC_InsertDate, ModifiedDate AS SRC_ModifiedDate, datasource,
         (EncounterID IS NULL OR PatientID IS NULL OR TransactionID IS NULL OR VisitDate IS NULL) AS is_quarantined
  FROM emr_transactions
),
silver_tx_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY (SRC_ModifiedDate IS NOT NULL) DESC, SRC_ModifiedDate DESC, ((CASE WHEN TransactionID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_TransactionID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN EncounterID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PatientID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProviderID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN DeptID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN VisitDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ServiceDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PaidDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN VisitType IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Amount IS NULL THEN 1 ELSE 0 END) + (CASE WHEN AmountType IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PaidAmount IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ClaimID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PayorID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ProcedureCode IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ICDCode IS NULL THEN 1 ELSE 0 END) + (CASE WHEN LineOfBusiness IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MedicaidID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MedicareID IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_InsertDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN SRC_ModifiedDate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN datasource IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, TransactionID DESC NULLS LAST, SRC_TransactionID DESC NULLS LAST, EncounterID DESC NULLS LAST, PatientID DESC NULLS LAST, ProviderID DESC NULLS LAST, DeptID DESC NULLS LAST, VisitDate DESC NULLS LAST, ServiceDate DESC NULLS LAST, PaidDate DESC NULLS LAST, VisitType DESC NULLS LAST, Amount DESC NULLS LAST, AmountType DESC NULLS LAST, PaidAmount DESC NULLS LAST, ClaimID DESC NULLS LAST, PayorID DESC NULLS LAST, ProcedureCode DESC NULLS LAST, ICDCode DESC NULLS LAST, LineOfBusiness DESC NULLS LAST, MedicaidID DESC NULLS LAST, MedicareID DESC NULLS LAST, SRC_InsertDate DESC NULLS LAST, SRC_ModifiedDate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
  FROM silver_tx_shaped WHERE TransactionID IS NOT NULL
),
silver_tx AS (
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMP '2025-07-01 00:00:00' AS audit_insertdate, TIMESTAMP '2025-07-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM silver_tx_ranked WHERE _rn = 1
  UNION ALL
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined, TIMESTAMP '2025-07-01 00:00:00' AS audit_insertdate, TIMESTAMP '2025-07-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM (SELECT DISTINCT TransactionID, SRC_TransactionID, EncounterID, PatientID, ProviderID, DeptID, VisitDate, ServiceDate, PaidDate, VisitType, Amount, AmountType, PaidAmount, ClaimID, PayorID, ProcedureCode, ICDCode, LineOfBusiness, MedicaidID, MedicareID, SRC_InsertDate, SRC_ModifiedDate, datasource, is_quarantined FROM silver_tx_shaped WHERE TransactionID IS NULL)
),
silver_enc_shaped AS (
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
),
claims_tagged AS (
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
),
silver_pat_shaped AS (
  SELECT PatientID || '-' || datasource AS patient_key, PatientID AS src_patientid, FirstName AS firstname,
         LastName AS lastname, MiddleName AS middlename, SSN AS ssn, PhoneNumber AS phonenumber,
         Gender AS gender, DOB AS dob, Address AS address, datasource,
         CASE WHEN datasource = 'hos-a' THEN ModifiedDate WHEN datasource = 'hos-b' THEN Updated_Date END AS src_modifieddate,
         (PatientID IS NULL) AS is_quarantined
  FROM emr_patients
),
silver_pat_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patient_key ORDER BY (src_modifieddate IS NOT NULL) DESC, src_modifieddate DESC, ((CASE WHEN patient_key IS NULL THEN 1 ELSE 0 END) + (CASE WHEN src_patientid IS NULL THEN 1 ELSE 0 END) + (CASE WHEN firstname IS NULL THEN 1 ELSE 0 END) + (CASE WHEN lastname IS NULL THEN 1 ELSE 0 END) + (CASE WHEN middlename IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ssn IS NULL THEN 1 ELSE 0 END) + (CASE WHEN phonenumber IS NULL THEN 1 ELSE 0 END) + (CASE WHEN gender IS NULL THEN 1 ELSE 0 END) + (CASE WHEN dob IS NULL THEN 1 ELSE 0 END) + (CASE WHEN address IS NULL THEN 1 ELSE 0 END) + (CASE WHEN datasource IS NULL THEN 1 ELSE 0 END) + (CASE WHEN src_modifieddate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, patient_key DESC NULLS LAST, src_patientid DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, middlename DESC NULLS LAST, ssn DESC NULLS LAST, phonenumber DESC NULLS LAST, gender DESC NULLS LAST, dob DESC NULLS LAST, address DESC NULLS LAST, datasource DESC NULLS LAST, src_modifieddate DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
  FROM silver_pat_shaped WHERE patient_key IS NOT NULL
),
silver_pat AS (
  SELECT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address, datasource, src_modifieddate, is_quarantined, TIMESTAMP '2025-07-01 00:00:00' AS inserted_date, TIMESTAMP '2025-07-01 00:00:00' AS modified_date, true AS is_current
  FROM silver_pat_ranked WHERE _rn = 1
  UNION ALL
  SELECT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address, datasource, src_modifieddate, is_quarantined, TIMESTAMP '2025-07-01 00:00:00' AS inserted_date, TIMESTAMP '2025-07-01 00:00:00' AS modified_date, true AS is_current
  FROM (SELECT DISTINCT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address, datasource, src_modifieddate, is_quarantined FROM silver_pat_shaped WHERE patient_key IS NULL)
),
silver_prov AS (
  SELECT *, (ProviderID IS NULL OR DeptID IS NULL) AS is_quarantined
  FROM (SELECT DISTINCT ProviderID, FirstName, LastName, Specialization, DeptID, CAST(NPI AS BIGINT) AS NPI, datasource
        FROM emr_providers)
),
silver_dept AS (
  SELECT DeptID || '-' || datasource AS Dept_Id, DeptID AS SRC_Dept_Id, Name, datasource,
         (DeptID IS NULL OR Name IS NULL) AS is_quarantined
  FROM emr_departments
),
silver_cpt_shaped AS (
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status,
         (cpt_codes IS NULL OR procedure_code_descriptions IS NULL) AS is_quarantined
  FROM cpt_landing
),
silver_cpt_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cpt_codes ORDER BY ((CASE WHEN cpt_codes IS NULL THEN 1 ELSE 0 END) + (CASE WHEN procedure_code_category IS NULL THEN 1 ELSE 0 END) + (CASE WHEN procedure_code_descriptions IS NULL THEN 1 ELSE 0 END) + (CASE WHEN code_status IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, cpt_codes DESC NULLS LAST, procedure_code_category DESC NULLS LAST, procedure_code_descriptions DESC NULLS LAST, code_status DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
  FROM silver_cpt_shaped WHERE cpt_codes IS NOT NULL
),
silver_cpt AS (
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined, TIMESTAMP '2025-07-01 00:00:00' AS audit_insertdate, TIMESTAMP '2025-07-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM silver_cpt_ranked WHERE _rn = 1
  UNION ALL
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined, TIMESTAMP '2025-07-01 00:00:00' AS audit_insertdate, TIMESTAMP '2025-07-01 00:00:00' AS audit_modifieddate, true AS is_current
  FROM (SELECT DISTINCT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined FROM silver_cpt_shaped WHERE cpt_codes IS NULL)
)
SELECT table_name, datasource, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE is_quarantined) AS quarantined_count
FROM (
  SELECT 'transactions' AS table_name, datasource, is_quarantined FROM silver_tx
  UNION ALL SELECT 'encounters', datasource, is_quarantined FROM silver_enc
  UNION ALL SELECT 'claims', datasource, is_quarantined FROM silver_claims
  UNION ALL SELECT 'patients', datasource, is_quarantined FROM silver_pat
  UNION ALL SELECT 'providers', datasource, is_quarantined FROM silver_prov
  UNION ALL SELECT 'departments', datasource, is_quarantined FROM silver_dept
  UNION ALL SELECT 'procedure_codes', CAST(NULL AS VARCHAR), is_quarantined FROM silver_cpt
) GROUP BY 1, 2
