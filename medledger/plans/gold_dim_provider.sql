-- Reference result of the gold dim provider job (DuckDB, over the raw tables).
WITH silver_prov AS (
  SELECT *, (ProviderID IS NULL OR DeptID IS NULL) AS is_quarantined
  FROM (SELECT DISTINCT ProviderID, FirstName, LastName, Specialization, DeptID, CAST(NPI AS BIGINT) AS NPI, datasource
        FROM emr_providers)
),
dim_provider AS (
  SELECT ProviderID, FirstName, LastName, DeptID || '-' || datasource AS DeptID, NPI, datasource
  FROM silver_prov WHERE NOT is_quarantined
)
SELECT * FROM dim_provider
