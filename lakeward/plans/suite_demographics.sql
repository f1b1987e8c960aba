-- Seven checks on cleaned demographics.
WITH d AS {silver_demographics}, c AS {silver_customers},
u AS (SELECT * FROM d WHERE cid NOT IN (SELECT cst_key FROM c)),
b AS (
  SELECT 'customer_reference' AS check_name, (SELECT count(*) FROM u) AS failing_rows
  UNION ALL SELECT 'residual_prefix', (SELECT count(*) FROM d WHERE cid LIKE 'NAS%')
  UNION ALL SELECT 'unrecognised_id', (SELECT count(*) FROM u WHERE cid IS NULL OR cid NOT LIKE 'NAS%')
  UNION ALL SELECT 'future_birth_date', (SELECT count(*) FROM d WHERE bdate > DATE '2025-01-07')
  UNION ALL SELECT 'pre_1900_birth_date', (SELECT count(*) FROM d WHERE bdate < DATE '1900-01-01')
  UNION ALL SELECT 'gender_domain', (SELECT count(*) FROM d WHERE gen IS NULL OR gen NOT IN ('Male', 'Female', 'Unknown'))
  UNION ALL SELECT 'blank_id', (SELECT count(*) FROM d WHERE cid IS NULL OR trim(cid, ' ') = '')
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM b
