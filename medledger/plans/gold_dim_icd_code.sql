-- Reference result of the gold dim icd code job (DuckDB, over the raw tables).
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
)
SELECT icd_code, icd_code_type, code_description, TIMESTAMP '2025-07-01 00:00:00' AS refreshed_at FROM icd
