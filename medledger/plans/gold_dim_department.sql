-- Reference result of the gold dim department job (DuckDB, over the raw tables).
WITH silver_dept AS (
  SELECT DeptID || '-' || datasource AS Dept_Id, DeptID AS SRC_Dept_Id, Name, datasource,
         (DeptID IS NULL OR Name IS NULL) AS is_quarantined
  FROM emr_departments
),
dim_department AS (
  SELECT DISTINCT Dept_Id, SRC_Dept_Id, Name, datasource FROM silver_dept WHERE NOT is_quarantined
)
SELECT * FROM dim_department
