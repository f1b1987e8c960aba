-- Silver sales lines with surrogate keys from both dimensions, -1 where none matches.
WITH s AS {silver_sales}, dp AS {dim_products}, dc AS {dim_customers}
SELECT s.sls_ord_num AS order_number, coalesce(dp.product_key, -1) AS product_key,
       coalesce(dc.customer_key, -1) AS customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price,
       TIMESTAMPTZ '2025-01-07 00:00:00+00' AS _gold_processed_at, 'CRM' AS _source_system
FROM s LEFT JOIN dp ON dp.product_number = s.sls_prd_key LEFT JOIN dc ON dc.customer_id = s.sls_cust_id
