-- Reference result of the patients two batch history job (DuckDB, over the raw tables).
WITH pat_shaped AS (
  SELECT PatientID || '-' || datasource AS patient_key, PatientID AS src_patientid, FirstName AS firstname,
         LastName AS lastname, MiddleName AS middlename, SSN AS ssn, PhoneNumber AS phonenumber,
         Gender AS gender, DOB AS dob, Address AS address, datasource,
         CASE WHEN datasource = 'hos-a' THEN ModifiedDate WHEN datasource = 'hos-b' THEN Updated_Date END AS src_modifieddate,
         (PatientID IS NULL) AS is_quarantined
  FROM emr_patients
),
pat_b1 AS (SELECT * FROM pat_shaped WHERE src_modifieddate IS NULL OR src_modifieddate < DATE '2024-01-01'),
pat_b2 AS (SELECT * FROM pat_shaped WHERE src_modifieddate >= DATE '2024-01-01'),
pat_r1 AS (
  SELECT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address, datasource, src_modifieddate, is_quarantined FROM (SELECT *, row_number() OVER (PARTITION BY patient_key ORDER BY (src_modifieddate IS NOT NULL) DESC, src_modifieddate DESC, ((CASE WHEN patient_key IS NULL THEN 1 ELSE 0 END) + (CASE WHEN src_patientid IS NULL THEN 1 ELSE 0 END) + (CASE WHEN firstname IS NULL THEN 1 ELSE 0 END) + (CASE WHEN lastname IS NULL THEN 1 ELSE 0 END) + (CASE WHEN middlename IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ssn IS NULL THEN 1 ELSE 0 END) + (CASE WHEN phonenumber IS NULL THEN 1 ELSE 0 END) + (CASE WHEN gender IS NULL THEN 1 ELSE 0 END) + (CASE WHEN dob IS NULL THEN 1 ELSE 0 END) + (CASE WHEN address IS NULL THEN 1 ELSE 0 END) + (CASE WHEN datasource IS NULL THEN 1 ELSE 0 END) + (CASE WHEN src_modifieddate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, patient_key DESC NULLS LAST, src_patientid DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, middlename DESC NULLS LAST, ssn DESC NULLS LAST, phonenumber DESC NULLS LAST, gender DESC NULLS LAST, dob DESC NULLS LAST, address DESC NULLS LAST, datasource DESC NULLS LAST, src_modifieddate DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
                    FROM pat_b1 WHERE patient_key IS NOT NULL) WHERE _rn = 1
),
pat_n1 AS (SELECT DISTINCT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address, datasource, src_modifieddate, is_quarantined FROM pat_b1 WHERE patient_key IS NULL),
pat_r2 AS (
  SELECT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address, datasource, src_modifieddate, is_quarantined FROM (SELECT *, row_number() OVER (PARTITION BY patient_key ORDER BY (src_modifieddate IS NOT NULL) DESC, src_modifieddate DESC, ((CASE WHEN patient_key IS NULL THEN 1 ELSE 0 END) + (CASE WHEN src_patientid IS NULL THEN 1 ELSE 0 END) + (CASE WHEN firstname IS NULL THEN 1 ELSE 0 END) + (CASE WHEN lastname IS NULL THEN 1 ELSE 0 END) + (CASE WHEN middlename IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ssn IS NULL THEN 1 ELSE 0 END) + (CASE WHEN phonenumber IS NULL THEN 1 ELSE 0 END) + (CASE WHEN gender IS NULL THEN 1 ELSE 0 END) + (CASE WHEN dob IS NULL THEN 1 ELSE 0 END) + (CASE WHEN address IS NULL THEN 1 ELSE 0 END) + (CASE WHEN datasource IS NULL THEN 1 ELSE 0 END) + (CASE WHEN src_modifieddate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN is_quarantined IS NULL THEN 1 ELSE 0 END)) ASC, patient_key DESC NULLS LAST, src_patientid DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, middlename DESC NULLS LAST, ssn DESC NULLS LAST, phonenumber DESC NULLS LAST, gender DESC NULLS LAST, dob DESC NULLS LAST, address DESC NULLS LAST, datasource DESC NULLS LAST, src_modifieddate DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS _rn
                    FROM pat_b2 WHERE patient_key IS NOT NULL) WHERE _rn = 1
),
pat_n2 AS (SELECT DISTINCT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address, datasource, src_modifieddate, is_quarantined FROM pat_b2 WHERE patient_key IS NULL),
pat_j AS (
  SELECT t.patient_key AS _tk, b.patient_key AS _bk, (t.src_patientid IS DISTINCT FROM b.src_patientid OR t.firstname IS DISTINCT FROM b.firstname OR t.lastname IS DISTINCT FROM b.lastname OR t.middlename IS DISTINCT FROM b.middlename OR t.ssn IS DISTINCT FROM b.ssn OR t.phonenumber IS DISTINCT FROM b.phonenumber OR t.gender IS DISTINCT FROM b.gender OR t.dob IS DISTINCT FROM b.dob OR t.address IS DISTINCT FROM b.address OR t.datasource IS DISTINCT FROM b.datasource OR t.src_modifieddate IS DISTINCT FROM b.src_modifieddate OR t.is_quarantined IS DISTINCT FROM b.is_quarantined) AS _changed,
         t.patient_key AS t_patient_key, t.src_patientid AS t_src_patientid, t.firstname AS t_firstname, t.lastname AS t_lastname, t.middlename AS t_middlename, t.ssn AS t_ssn, t.phonenumber AS t_phonenumber, t.gender AS t_gender, t.dob AS t_dob, t.address AS t_address, t.datasource AS t_datasource, t.src_modifieddate AS t_src_modifieddate, t.is_quarantined AS t_is_quarantined, b.patient_key AS b_patient_key, b.src_patientid AS b_src_patientid, b.firstname AS b_firstname, b.lastname AS b_lastname, b.middlename AS b_middlename, b.ssn AS b_ssn, b.phonenumber AS b_phonenumber, b.gender AS b_gender, b.dob AS b_dob, b.address AS b_address, b.datasource AS b_datasource, b.src_modifieddate AS b_src_modifieddate, b.is_quarantined AS b_is_quarantined
  FROM pat_r1 t FULL OUTER JOIN pat_r2 b ON t.patient_key = b.patient_key
),
pat_hist AS (
  SELECT t_patient_key AS patient_key, t_src_patientid AS src_patientid, t_firstname AS firstname, t_lastname AS lastname, t_middlename AS middlename, t_ssn AS ssn, t_phonenumber AS phonenumber, t_gender AS gender, t_dob AS dob, t_address AS address, t_datasource AS datasource, t_src_modifieddate AS src_modifieddate, t_is_quarantined AS is_quarantined, TIMESTAMP '2024-01-01 00:00:00' AS inserted_date, TIMESTAMP '2024-01-01 00:00:00' AS modified_date, true AS is_current
  FROM pat_j WHERE _tk IS NOT NULL AND (_bk IS NULL OR NOT _changed)
  UNION ALL
  SELECT t_patient_key, t_src_patientid, t_firstname, t_lastname, t_middlename, t_ssn, t_phonenumber, t_gender, t_dob, t_address, t_datasource, t_src_modifieddate, t_is_quarantined, TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', false FROM pat_j WHERE _tk IS NOT NULL AND _bk IS NOT NULL AND _changed
  UNION ALL
  SELECT b_patient_key, b_src_patientid, b_firstname, b_lastname, b_middlename, b_ssn, b_phonenumber, b_gender, b_dob, b_address, b_datasource, b_src_modifieddate, b_is_quarantined, TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', true FROM pat_j WHERE _bk IS NOT NULL AND (_tk IS NULL OR _changed)
  UNION ALL
  SELECT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address, datasource, src_modifieddate, is_quarantined, TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-01 00:00:00', true FROM pat_n1
  UNION ALL
  SELECT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address, datasource, src_modifieddate, is_quarantined, TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-07-01 00:00:00', true FROM pat_n2 n WHERE NOT EXISTS (SELECT 1 FROM pat_n1 s WHERE s.patient_key IS NOT DISTINCT FROM n.patient_key AND s.src_patientid IS NOT DISTINCT FROM n.src_patientid AND s.firstname IS NOT DISTINCT FROM n.firstname AND s.lastname IS NOT DISTINCT FROM n.lastname AND s.middlename IS NOT DISTINCT FROM n.middlename AND s.ssn IS NOT DISTINCT FROM n.ssn AND s.phonenumber IS NOT DISTINCT FROM n.phonenumber AND s.gender IS NOT DISTINCT FROM n.gender AND s.dob IS NOT DISTINCT FROM n.dob AND s.address IS NOT DISTINCT FROM n.address AND s.datasource IS NOT DISTINCT FROM n.datasource AND s.src_modifieddate IS NOT DISTINCT FROM n.src_modifieddate AND s.is_quarantined IS NOT DISTINCT FROM n.is_quarantined)
)
SELECT * FROM pat_hist
