-- Seven checks on categories.
WITH k AS {silver_categories},
b AS (
  SELECT 'cat_whitespace' AS check_name, (SELECT count(*) FROM k WHERE cat <> trim(cat, ' ')) AS failing_rows
  UNION ALL SELECT 'subcat_whitespace', (SELECT count(*) FROM k WHERE subcat <> trim(subcat, ' '))
  UNION ALL SELECT 'maintenance_whitespace', (SELECT count(*) FROM k WHERE maintenance <> trim(maintenance, ' '))
  UNION ALL SELECT 'cat_domain', (SELECT count(*) FROM k WHERE cat IS NULL OR cat NOT IN ('Bikes', 'Accessories', 'Clothing', 'Components'))
  UNION ALL SELECT 'subcat_null', (SELECT count(*) FROM k WHERE subcat IS NULL)
  UNION ALL SELECT 'maintenance_domain', (SELECT count(*) FROM k WHERE maintenance IS NULL OR maintenance NOT IN ('Yes', 'No'))
  UNION ALL SELECT 'audit_time', (SELECT count(*) FROM k WHERE _silver_loaded_at IS NULL)
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM b
