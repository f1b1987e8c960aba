-- Each sales line matched to the product versions valid on its order date.
WITH s AS {silver_sales}, p AS {silver_products}
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_sales, p.prd_id, p.prd_nm, p.prd_cost, p.prd_start_dt
FROM s LEFT JOIN p ON p.prd_key = s.sls_prd_key AND p.prd_start_dt IS NOT NULL AND p.prd_start_dt <= s.sls_order_dt
     AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
