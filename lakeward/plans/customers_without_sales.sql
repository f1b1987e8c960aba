-- Cleaned customers whose id is on no sales line.
SELECT cst_id, cst_key, cst_create_date FROM {silver_customers} c
WHERE NOT EXISTS (SELECT 1 FROM crm_sales_details s WHERE s.sls_cust_id = c.cst_id)
