-- Reference result of the charges by diagnosis chapter job (DuckDB, over the raw tables).
WITH RECURSIVE g_fetch AS (SELECT request_key AS url, max_by(body, fetched_at) AS body FROM code_nodes WHERE status = 200 GROUP BY request_key),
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
chapters AS (SELECT DISTINCT child AS url FROM g_links WHERE parent = 'https://id.codes.example/release/2027/root'),
g_under(start, node, depth) AS (
  SELECT url, url, 0 FROM chapters
  UNION
  SELECT u.start, l.child, u.depth + 1 FROM g_under u JOIN g_links l ON l.parent = u.node WHERE u.depth < 64
),
chapter_codes AS (SELECT DISTINCT u.start, l.code FROM g_under u JOIN g_leaves l ON l.url = u.node),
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
)
SELECT n.code AS chapter_code, COUNT(f.TransactionID) AS line_count,
       CAST(COALESCE(SUM(CAST(f.Amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS charged
FROM chapters c JOIN g_nodes n ON n.url = c.url
LEFT JOIN chapter_codes cc ON cc.start = c.url
LEFT JOIN fact f ON f.ICDCode = cc.code
GROUP BY c.url, n.code
