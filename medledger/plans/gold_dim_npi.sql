-- Reference result of the gold dim npi job (DuckDB, over the raw tables).
WITH search_numbers AS (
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
SELECT npi_id, first_name, last_name, position, organisation_name, last_updated, TIMESTAMP '2025-07-01 00:00:00' AS refreshed_at FROM npi_hist WHERE is_current_flag
