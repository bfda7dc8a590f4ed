-- Reference result of the silver departments job (DuckDB, over the raw tables).
WITH silver_dept AS (
  SELECT DeptID || '-' || datasource AS Dept_Id, DeptID AS SRC_Dept_Id, Name, datasource,
         (DeptID IS NULL OR Name IS NULL) AS is_quarantined
  FROM emr_departments
)
SELECT * FROM silver_dept
