-- Five checks on the cleaned product table.
WITH p AS {silver_products}, s AS {silver_sales},
b AS (
  SELECT 'sales_product_reference' AS check_name,
         (SELECT count(*) FROM s WHERE sls_prd_key NOT IN (SELECT prd_key FROM p)) AS failing_rows
  UNION ALL SELECT 'name_whitespace', (SELECT count(*) FROM p WHERE prd_nm <> trim(prd_nm, ' '))
  UNION ALL SELECT 'line_whitespace', (SELECT count(*) FROM p WHERE prd_line <> trim(prd_line, ' '))
  UNION ALL SELECT 'cost_invalid', (SELECT count(*) FROM p WHERE prd_cost IS NULL OR prd_cost < 0)
  UNION ALL SELECT 'inverted_dates', (SELECT count(*) FROM p WHERE prd_end_dt < prd_start_dt)
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM b
