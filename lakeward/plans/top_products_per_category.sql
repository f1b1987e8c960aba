-- Best-selling products of each category; ranks 5 or better, ties kept.
WITH f AS {fact_sales}, dp AS {dim_products},
t AS (
  SELECT product_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount_total,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_total
  FROM f WHERE product_key <> -1 GROUP BY product_key
),
j AS (
  SELECT dp.category, t.product_key, dp.product_number, dp.product_name, t.sales_amount_total, t.quantity_total
  FROM t LEFT JOIN dp ON t.product_key = dp.product_key
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY sales_amount_total DESC) AS INTEGER) AS category_rank FROM j)
SELECT * FROM r WHERE category_rank <= 5
