-- Grain checks of the three gold tables with the shared publish verdict.
WITH f AS {fact_sales}, dp AS {dim_products}, dc AS {dim_customers},
g AS (
  SELECT 'dim_customers.customer_key' AS check_name, count(*) AS n FROM dc WHERE customer_key IS NOT NULL
  GROUP BY customer_key HAVING count(*) > 1
  UNION ALL SELECT 'dim_products.product_key', count(*) FROM dp WHERE product_key IS NOT NULL
  GROUP BY product_key HAVING count(*) > 1
  UNION ALL SELECT 'fact_sales.grain', count(*) FROM f
  WHERE customer_key IS NOT NULL AND product_key IS NOT NULL AND order_number IS NOT NULL
  GROUP BY customer_key, product_key, order_number HAVING count(*) > 1
),
names AS (SELECT * FROM (VALUES ('dim_customers.customer_key'), ('dim_products.product_key'), ('fact_sales.grain')) t(check_name)),
r AS (
  SELECT names.check_name, CAST(count(g.n) AS BIGINT) AS duplicate_groups,
         CAST(coalesce(sum(g.n - 1), 0) AS BIGINT) AS duplicate_rows
  FROM names LEFT JOIN g ON names.check_name = g.check_name GROUP BY names.check_name
)
SELECT check_name, duplicate_groups, duplicate_rows, max(duplicate_groups) OVER () = 0 AS publish FROM r
