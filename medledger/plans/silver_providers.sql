-- Reference result of the silver providers job (DuckDB, over the raw tables).
WITH silver_prov AS (
  SELECT *, (ProviderID IS NULL OR DeptID IS NULL) AS is_quarantined
  FROM (SELECT DISTINCT ProviderID, FirstName, LastName, Specialization, DeptID, CAST(NPI AS BIGINT) AS NPI, datasource
        FROM emr_providers)
)
SELECT * FROM silver_prov
