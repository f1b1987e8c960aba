-- Customers ranked by total sales; every customer ranked 100 or better.
WITH f AS {fact_sales}, dc AS {dim_customers},
t AS (
  SELECT customer_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount_total,
         count(DISTINCT order_number) AS orders
  FROM f WHERE customer_key <> -1 GROUP BY customer_key
),
r AS (SELECT *, CAST(rank() OVER (ORDER BY sales_amount_total DESC) AS INTEGER) AS sales_rank FROM t)
SELECT r.customer_key, dc.customer_id, dc.country, r.orders, r.sales_amount_total, r.sales_rank
FROM r LEFT JOIN dc ON r.customer_key = dc.customer_key
WHERE r.sales_rank <= 100
