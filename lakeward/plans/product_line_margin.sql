-- Revenue, cost of goods (quantity x current unit cost) and margin per product line and order month.
WITH f AS {fact_sales}, dp AS {dim_products},
r AS (
  SELECT dp.product_line, date_trunc('month', f.order_date)::DATE AS order_month, f.sales_amount,
         CAST(f.quantity AS BIGINT) * CAST(dp.cost AS BIGINT) AS cost
  FROM f LEFT JOIN dp ON f.product_key = dp.product_key
  WHERE f.order_date IS NOT NULL
)
SELECT product_line, order_month, count(*) AS lines,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount_total,
       CAST(coalesce(sum(cost), 0) AS BIGINT) AS cost_total,
       CAST(coalesce(sum(sales_amount), 0) - coalesce(sum(cost), 0) AS BIGINT) AS margin
FROM r GROUP BY 1, 2
