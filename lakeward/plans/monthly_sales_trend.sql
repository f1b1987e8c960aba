-- Monthly lines, orders, customers and sales with a year-to-date running total.
WITH f AS {fact_sales},
m AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
         count(DISTINCT order_number) AS orders,
         count(DISTINCT CASE WHEN customer_key <> -1 THEN customer_key END) AS customers,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount_total
  FROM f WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT *, CAST(sum(sales_amount_total) OVER (PARTITION BY year(order_month) ORDER BY order_month
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_sales_amount
FROM m
