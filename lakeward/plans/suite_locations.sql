-- Four checks on cleaned locations.
WITH l AS {silver_locations}, c AS {silver_customers},
b AS (
  SELECT 'customer_reference' AS check_name, (SELECT count(*) FROM l WHERE cid NOT IN (SELECT cst_key FROM c)) AS failing_rows
  UNION ALL SELECT 'residual_dash', (SELECT count(*) FROM l WHERE cid LIKE '%-%')
  UNION ALL SELECT 'country_unnormalised', (SELECT count(*) FROM l WHERE cntry IS NULL OR trim(cntry, ' ') = ''
      OR upper(cntry) IN ('US', 'USA', 'DE'))
  UNION ALL SELECT 'audit_time', (SELECT count(*) FROM l WHERE _silver_loaded_at IS NULL)
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM b
