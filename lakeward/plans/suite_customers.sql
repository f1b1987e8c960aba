-- Six checks on the cleaned customer table.
WITH c AS {silver_customers}, g AS (SELECT cst_id, count(*) AS n FROM c GROUP BY cst_id),
b AS (
  SELECT 'null_id' AS check_name, (SELECT count(*) FROM c WHERE cst_id IS NULL) AS failing_rows
  UNION ALL SELECT 'duplicate_id', (SELECT count(*) FROM g WHERE cst_id IS NOT NULL AND n > 1)
  UNION ALL SELECT 'surviving_versions', (SELECT coalesce(sum(n - 1), 0) FROM g)
  UNION ALL SELECT 'whitespace', (SELECT count(*) FROM c WHERE cst_key <> trim(cst_key, ' ')
      OR cst_firstname <> trim(cst_firstname, ' ') OR cst_lastname <> trim(cst_lastname, ' ')
      OR cst_marital_status <> trim(cst_marital_status, ' ') OR cst_gndr <> trim(cst_gndr, ' '))
  UNION ALL SELECT 'gender_domain', (SELECT count(*) FROM c WHERE cst_gndr IS NULL OR cst_gndr NOT IN ('Male', 'Female', 'Unknown'))
  UNION ALL SELECT 'marital_domain', (SELECT count(*) FROM c WHERE cst_marital_status IS NULL
      OR cst_marital_status NOT IN ('Married', 'Single', 'Unknown'))
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM b
