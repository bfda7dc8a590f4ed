-- Reference result of the star schema build job (DuckDB, over the raw tables).
WITH RECURSIVE e_fetch AS (SELECT request_key AS url, min_by(body, fetched_at) AS body FROM code_nodes WHERE status = 200 GROUP BY request_key),
e_nodes AS (
  SELECT url, json_extract_string(body, '$.code') AS code, json_extract_string(body, '$.title."@value"') AS title,
         json_exists(body, '$.child') AS is_inner, body FROM e_fetch
),
e_links AS (
  SELECT DISTINCT parent, child FROM (
    SELECT url AS parent, unnest(json_extract_string(body, '$.child[*]')) AS child FROM e_nodes WHERE is_inner)
  WHERE child IS NOT NULL
),
e_walk(node, depth) AS (
  SELECT 'https://id.codes.example/release/2027/root', 0
  UNION
  SELECT l.child, w.depth + 1 FROM e_walk w JOIN e_links l ON l.parent = w.node WHERE w.depth < 64
),
e_reach AS (SELECT node, MIN(depth) AS depth FROM e_walk GROUP BY node),
e_leaves AS (
  SELECT n.url, n.code, n.title, r.depth FROM e_reach r JOIN e_nodes n ON n.url = r.node
  WHERE NOT n.is_inner AND n.code IS NOT NULL AND n.title IS NOT NULL
),
g_fetch AS (SELECT request_key AS url, max_by(body, fetched_at) AS body FROM code_nodes WHERE status = 200 GROUP BY request_key),
g_nodes AS (
  SELECT url, json_extract_string(body, '$.code') AS code, json_extract_string(body, '$.title."@value"') AS title,
         json_exists(body, '$.child') AS is_inner, body FROM g_fetch
),
g_links AS (
  SELECT DISTINCT parent, child FROM (
    SELECT url AS parent, unnest(json_extract_string(body, '$.child[*]')) AS child FROM g_nodes WHERE is_inner)
  WHERE child IS NOT NULL
),
g_walk(node, depth) AS (
  SELECT 'https://id.codes.example/release/2027/root', 0
  UNION
  SELECT l.child, w.depth + 1 FROM g_walk w JOIN g_links l ON l.parent = w.node WHERE w.depth < 64
),
g_reach AS (SELECT node, MIN(depth) AS depth FROM g_walk GROUP BY node),
g_leaves AS (
  SELECT n.url, n.code, n.title, r.depth FROM g_reach r JOIN g_nodes n ON n.url = r.node
  WHERE NOT n.is_inner AND n.code IS NOT NULL AND n.title IS NOT NULL
),
b1 AS (SELECT code AS icd_code, 'ICD-10' AS icd_code_type, title AS code_description, DATE '2025-07-01' AS inserted_date, DATE '2025-07-01' AS updated_date, true AS is_current_flag FROM e_leaves),
b2 AS (SELECT code AS icd_code, 'ICD-10' AS icd_code_type, title AS code_description, DATE '2025-08-01' AS inserted_date, DATE '2025-08-01' AS updated_date, true AS is_current_flag FROM g_leaves),
icd AS (
  SELECT COALESCE(t.icd_code, b.icd_code) AS icd_code,
         CASE WHEN t.icd_code IS NULL THEN b.icd_code_type ELSE t.icd_code_type END AS icd_code_type,
         CASE WHEN t.icd_code IS NULL THEN b.code_description
              WHEN b.icd_code IS NOT NULL AND t.code_description IS DISTINCT FROM b.code_description THEN b.code_description
              ELSE t.code_description END AS code_description,
         CASE WHEN t.icd_code IS NULL THEN b.inserted_date ELSE t.inserted_date END AS inserted_date,
         CASE WHEN t.icd_code IS NULL THEN b.updated_date
              WHEN b.icd_code IS NOT NULL AND t.code_description IS DISTINCT FROM b.code_description THEN DATE '2025-08-01'
              ELSE t.updated_date END AS updated_date,
         CASE WHEN t.icd_code IS NULL THEN b.is_current_flag
              WHEN b.icd_code IS NOT NULL AND t.code_description IS DISTINCT FROM b.code_description THEN false
              ELSE t.is_current_flag END AS is_current_flag
  FROM b1 t FULL OUTER JOIN b2 b ON t.icd_code = b.icd_code
),
silver_tx_shaped AS (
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
fact AS (
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID || '-' || datasource AS FK_PatientID,
         (CASE WHEN datasource = 'hos-a' THEN 'H1-' ELSE 'H2-' END) || ProviderID AS FK_ProviderID,
         DeptID || '-' || datasource AS FK_DeptID, ICDCode, CAST(ProcedureCode AS VARCHAR) AS ProcedureCode,
         VisitType, ServiceDate, PaidDate, Amount, PaidAmount, AmountType, ClaimID, datasource,
         TIMESTAMP '2025-07-01 00:00:00' AS refreshed_at
  FROM silver_tx WHERE is_current AND NOT is_quarantined
),
silver_prov AS (
  SELECT *, (ProviderID IS NULL OR DeptID IS NULL) AS is_quarantined
  FROM (SELECT DISTINCT ProviderID, FirstName, LastName, Specialization, DeptID, CAST(NPI AS BIGINT) AS NPI, datasource
        FROM emr_providers)
),
dim_provider AS (
  SELECT ProviderID, FirstName, LastName, DeptID || '-' || datasource AS DeptID, NPI, datasource
  FROM silver_prov WHERE NOT is_quarantined
),
silver_dept AS (
  SELECT DeptID || '-' || datasource AS Dept_Id, DeptID AS SRC_Dept_Id, Name, datasource,
         (DeptID IS NULL OR Name IS NULL) AS is_quarantined
  FROM emr_departments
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
),
dim_cpt AS (
  SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, TIMESTAMP '2025-07-01 00:00:00' AS refreshed_at
  FROM silver_cpt WHERE is_current AND NOT is_quarantined
),
search_numbers AS (
  SELECT DISTINCT json_extract_string(x, '$.number') AS number
  FROM (SELECT unnest(json_extract(body, '$.results[*]')) AS x
        FROM registry_responses WHERE request_kind = 'search' AND status = 200 AND json_valid(body))
  WHERE json_extract_string(x, '$.number') IS NOT NULL
),
latest_detail AS (
  SELECT request_key, max_by({'status': status, 'body': body}, fetched_at) AS r
  FROM registry_responses WHERE request_kind = 'detail' GROUP BY request_key
),
detail_results AS (
  SELECT unnest(json_extract(r.body, '$.results[*]')) AS x
  FROM latest_detail
  WHERE r.status = 200 AND json_valid(r.body) AND request_key IN (SELECT number FROM search_numbers)
),
registry AS (
  SELECT json_extract_string(x, '$.number') AS npi_id,
         CASE WHEN json_extract_string(x, '$.enumeration_type') = 'NPI-1'
              THEN CASE WHEN json_exists(x, '$.basic.first_name') THEN json_extract_string(x, '$.basic.first_name') ELSE '' END
              ELSE CASE WHEN json_exists(x, '$.basic.authorized_official_first_name') THEN json_extract_string(x, '$.basic.authorized_official_first_name') ELSE '' END
         END AS first_name,
         CASE WHEN json_extract_string(x, '$.enumeration_type') = 'NPI-1'
              THEN CASE WHEN json_exists(x, '$.basic.last_name') THEN json_extract_string(x, '$.basic.last_name') ELSE '' END
              ELSE CASE WHEN json_exists(x, '$.basic.authorized_official_last_name') THEN json_extract_string(x, '$.basic.authorized_official_last_name') ELSE '' END
         END AS last_name,
         CASE WHEN json_exists(x, '$.basic.authorized_official_title_or_position') THEN json_extract_string(x, '$.basic.authorized_official_title_or_position') ELSE '' END AS position,
         CASE WHEN json_exists(x, '$.basic.organization_name') THEN json_extract_string(x, '$.basic.organization_name') ELSE '' END AS organisation_name,
         CASE WHEN json_exists(x, '$.basic.last_updated') THEN json_extract_string(x, '$.basic.last_updated') ELSE '' END AS last_updated,
         DATE '2025-07-01' AS refreshed_at
  FROM detail_results
),
search_numbers_e AS (
  SELECT DISTINCT json_extract_string(x, '$.number') AS number
  FROM (SELECT unnest(json_extract(body, '$.results[*]')) AS x
        FROM registry_responses WHERE request_kind = 'search' AND status = 200 AND json_valid(body))
  WHERE json_extract_string(x, '$.number') IS NOT NULL
),
earliest_detail AS (
  SELECT request_key, min_by({'status': status, 'body': body}, fetched_at) AS r
  FROM registry_responses WHERE request_kind = 'detail' GROUP BY request_key
),
detail_results_e AS (
  SELECT unnest(json_extract(r.body, '$.results[*]')) AS x
  FROM earliest_detail
  WHERE r.status = 200 AND json_valid(r.body) AND request_key IN (SELECT number FROM search_numbers_e)
),
registry_e AS (
  SELECT json_extract_string(x, '$.number') AS npi_id,
         CASE WHEN json_extract_string(x, '$.enumeration_type') = 'NPI-1'
              THEN CASE WHEN json_exists(x, '$.basic.first_name') THEN json_extract_string(x, '$.basic.first_name') ELSE '' END
              ELSE CASE WHEN json_exists(x, '$.basic.authorized_official_first_name') THEN json_extract_string(x, '$.basic.authorized_official_first_name') ELSE '' END
         END AS first_name,
         CASE WHEN json_extract_string(x, '$.enumeration_type') = 'NPI-1'
              THEN CASE WHEN json_exists(x, '$.basic.last_name') THEN json_extract_string(x, '$.basic.last_name') ELSE '' END
              ELSE CASE WHEN json_exists(x, '$.basic.authorized_official_last_name') THEN json_extract_string(x, '$.basic.authorized_official_last_name') ELSE '' END
         END AS last_name,
         CASE WHEN json_exists(x, '$.basic.authorized_official_title_or_position') THEN json_extract_string(x, '$.basic.authorized_official_title_or_position') ELSE '' END AS position,
         CASE WHEN json_exists(x, '$.basic.organization_name') THEN json_extract_string(x, '$.basic.organization_name') ELSE '' END AS organisation_name,
         CASE WHEN json_exists(x, '$.basic.last_updated') THEN json_extract_string(x, '$.basic.last_updated') ELSE '' END AS last_updated,
         DATE '2025-07-01' AS refreshed_at
  FROM detail_results_e
),
npi_hist AS (
  SELECT t.npi_id, t.first_name, t.last_name, t.position, t.organisation_name, t.last_updated, DATE '2025-07-01' AS inserted_date,
         CASE WHEN b.npi_id IS NOT NULL AND (t.first_name IS DISTINCT FROM b.first_name OR t.last_name IS DISTINCT FROM b.last_name OR t.position IS DISTINCT FROM b.position OR t.organisation_name IS DISTINCT FROM b.organisation_name OR t.last_updated IS DISTINCT FROM b.last_updated) THEN DATE '2025-07-02' ELSE DATE '2025-07-01' END AS updated_date,
         NOT (b.npi_id IS NOT NULL AND (t.first_name IS DISTINCT FROM b.first_name OR t.last_name IS DISTINCT FROM b.last_name OR t.position IS DISTINCT FROM b.position OR t.organisation_name IS DISTINCT FROM b.organisation_name OR t.last_updated IS DISTINCT FROM b.last_updated)) AS is_current_flag
  FROM registry_e t LEFT JOIN registry b ON t.npi_id = b.npi_id
  UNION ALL
  SELECT b.npi_id, b.first_name, b.last_name, b.position, b.organisation_name, b.last_updated, DATE '2025-07-02', DATE '2025-07-02', true
  FROM registry b LEFT JOIN registry_e t ON t.npi_id = b.npi_id
  WHERE t.npi_id IS NULL OR (t.first_name IS DISTINCT FROM b.first_name OR t.last_name IS DISTINCT FROM b.last_name OR t.position IS DISTINCT FROM b.position OR t.organisation_name IS DISTINCT FROM b.organisation_name OR t.last_updated IS DISTINCT FROM b.last_updated)
)
SELECT 'fact_transactions' AS table_name, COUNT(*) AS row_count FROM fact
UNION ALL SELECT 'dim_patient', COUNT(*) FROM dim_patient
UNION ALL SELECT 'dim_provider', COUNT(*) FROM dim_provider
UNION ALL SELECT 'dim_department', COUNT(*) FROM dim_department
UNION ALL SELECT 'dim_cpt_code', COUNT(*) FROM dim_cpt
UNION ALL SELECT 'dim_npi', COUNT(*) FROM npi_hist WHERE is_current_flag
UNION ALL SELECT 'dim_icd_code', COUNT(*) FROM icd
