-- Per resolved customer: order dates, orders, lines, totals and average order value.
WITH f AS {fact_sales}, dc AS {dim_customers},
t AS (
  SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         count(DISTINCT order_number) AS orders, count(*) AS lines,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount_total
  FROM f WHERE customer_key <> -1 GROUP BY customer_key
)
SELECT t.customer_key, dc.customer_id, dc.country, t.first_order_date, t.last_order_date, t.orders, t.lines,
       t.sales_amount_total, t.sales_amount_total::DOUBLE / nullif(t.orders, 0) AS avg_order_value
FROM t LEFT JOIN dc ON t.customer_key = dc.customer_key
