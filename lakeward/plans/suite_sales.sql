-- Six checks on cleaned sales.
WITH s AS {silver_sales}, p AS {silver_products}, c AS {silver_customers},
b AS (
  SELECT 'product_reference' AS check_name,
         (SELECT count(*) FROM s WHERE sls_prd_key NOT IN (SELECT prd_key FROM p)) AS failing_rows
  UNION ALL SELECT 'customer_reference', (SELECT count(*) FROM s WHERE sls_cust_id NOT IN (SELECT cst_id FROM c))
  UNION ALL SELECT 'order_after_ship', (SELECT count(*) FROM s WHERE sls_order_dt > sls_ship_dt)
  UNION ALL SELECT 'date_range', (SELECT count(*) FROM s WHERE
      sls_order_dt < DATE '2000-01-01' OR sls_order_dt > DATE '2025-01-07'
      OR sls_ship_dt < DATE '2000-01-01' OR sls_ship_dt > DATE '2025-01-07'
      OR sls_due_dt < DATE '2000-01-01' OR sls_due_dt > DATE '2025-01-07')
  UNION ALL SELECT 'invalid_measures', (SELECT count(*) FROM s WHERE sls_sales IS NULL OR sls_sales <= 0
      OR sls_quantity IS NULL OR sls_quantity <= 0 OR sls_price IS NULL OR sls_price <= 0)
  UNION ALL SELECT 'amount_identity', (SELECT count(*) FROM s WHERE sls_sales <> sls_quantity * sls_price)
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM b
