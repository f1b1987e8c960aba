-- Rows written and rejected per silver table.
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM {silver_customers}) AS rows_written,
       (SELECT count(*) FROM crm_cust_info WHERE cst_id IS NULL) AS rows_rejected
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM {silver_products}),
       (SELECT count(*) FROM crm_prd_info WHERE prd_id IS NULL OR prd_key IS NULL OR length(trim(prd_key, ' ')) < 7)
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), 0
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), 0
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), 0
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), 0
