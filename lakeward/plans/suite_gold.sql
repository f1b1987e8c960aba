-- Six checks on the star schema.
WITH f AS {fact_sales}, dp AS {dim_products}, dc AS {dim_customers},
b AS (
  SELECT 'fact_product_reference' AS check_name,
         (SELECT count(*) FROM f WHERE product_key NOT IN (SELECT product_key FROM dp)) AS failing_rows
  UNION ALL SELECT 'fact_customer_reference', (SELECT count(*) FROM f WHERE customer_key NOT IN (SELECT customer_key FROM dc))
  UNION ALL SELECT 'fact_product_key_null', (SELECT count(*) FROM f WHERE product_key IS NULL)
  UNION ALL SELECT 'fact_customer_key_null', (SELECT count(*) FROM f WHERE customer_key IS NULL)
  UNION ALL SELECT 'dim_products_key_unique', (SELECT count(*) - count(DISTINCT product_key) FROM dp)
  UNION ALL SELECT 'dim_customers_key_unique', (SELECT count(*) - count(DISTINCT customer_key) FROM dc)
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM b
