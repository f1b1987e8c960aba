-- Fact lines whose product or customer did not resolve, with raw keys and reasons.
WITH s AS {silver_sales}, dp AS {dim_products}, dc AS {dim_customers},
j AS (
  SELECT s.sls_ord_num AS order_number, s.sls_prd_key, s.sls_cust_id,
         coalesce(dp.product_key, -1) AS product_key, coalesce(dc.customer_key, -1) AS customer_key,
         s.sls_sales AS sales_amount
  FROM s LEFT JOIN dp ON dp.product_number = s.sls_prd_key LEFT JOIN dc ON dc.customer_id = s.sls_cust_id
)
SELECT order_number, sls_prd_key, sls_cust_id,
       CASE WHEN sls_prd_key IS NULL THEN 'null_key' WHEN product_key = -1 THEN 'no_current_product' END AS product_reason,
       CASE WHEN sls_cust_id IS NULL THEN 'null_key' WHEN customer_key = -1 THEN 'no_customer' END AS customer_reason,
       sales_amount
FROM j WHERE product_key = -1 OR customer_key = -1
