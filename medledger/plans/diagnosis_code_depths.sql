-- Reference result of the diagnosis code depths job (DuckDB, over the raw tables).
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
)
SELECT l.code AS icd_code, CAST(l.depth AS INTEGER) AS min_depth,
       CAST((SELECT COUNT(DISTINCT k.parent) FROM g_links k WHERE k.child = l.url AND k.parent IN (SELECT node FROM g_reach)) AS INTEGER) AS parent_count
FROM g_leaves l
