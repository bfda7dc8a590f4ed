-- Reference result of the orphan fact references job (DuckDB, over the raw tables).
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
fact AS (
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID || '-' || datasource AS FK_PatientID,
         (CASE WHEN datasource = 'hos-a' THEN 'H1-' ELSE 'H2-' END) || ProviderID AS FK_ProviderID,
         DeptID || '-' || datasource AS FK_DeptID, ICDCode, CAST(ProcedureCode AS VARCHAR) AS ProcedureCode,
         VisitType, ServiceDate, PaidDate, Amount, PaidAmount, AmountType, ClaimID, datasource,
         TIMESTAMP '2025-07-01 00:00:00' AS refreshed_at
  FROM silver_tx WHERE is_current AND NOT is_quarantined
),
dim_provider AS (
  SELECT ProviderID, FirstName, LastName, DeptID || '-' || datasource AS DeptID, NPI, datasource
  FROM silver_prov WHERE NOT is_quarantined
),
dim_department AS (
  SELECT DISTINCT Dept_Id, SRC_Dept_Id, Name, datasource FROM silver_dept WHERE NOT is_quarantined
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
dim_patient AS (
  SELECT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address, datasource
  FROM silver_pat WHERE is_current AND NOT is_quarantined
)
SELECT datasource, reference, COUNT(*) AS fact_count, COUNT(*) FILTER (WHERE NOT known) AS orphan_count
FROM (
  SELECT datasource, 'patient' AS reference, FK_PatientID IN (SELECT patient_key FROM dim_patient WHERE patient_key IS NOT NULL) IS TRUE AS known FROM fact
  UNION ALL SELECT datasource, 'provider', FK_ProviderID IN (SELECT ProviderID FROM dim_provider WHERE ProviderID IS NOT NULL) IS TRUE FROM fact
  UNION ALL SELECT datasource, 'department', FK_DeptID IN (SELECT Dept_Id FROM dim_department WHERE Dept_Id IS NOT NULL) IS TRUE FROM fact
) GROUP BY 1, 2
