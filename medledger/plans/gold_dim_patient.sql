-- Reference result of the gold dim patient job (DuckDB, over the raw tables).
WITH silver_pat_shaped AS (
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
SELECT * FROM dim_patient
