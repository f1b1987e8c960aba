-- Rows with outer spaces in every text column of every extract.
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) FILTER (WHERE cst_key <> trim(cst_key, ' ')) AS failing_rows FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info', 'cst_firstname', count(*) FILTER (WHERE cst_firstname <> trim(cst_firstname, ' ')) FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info', 'cst_lastname', count(*) FILTER (WHERE cst_lastname <> trim(cst_lastname, ' ')) FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', count(*) FILTER (WHERE cst_marital_status <> trim(cst_marital_status, ' ')) FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info', 'cst_gndr', count(*) FILTER (WHERE cst_gndr <> trim(cst_gndr, ' ')) FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', 'prd_key', count(*) FILTER (WHERE prd_key <> trim(prd_key, ' ')) FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info', 'prd_nm', count(*) FILTER (WHERE prd_nm <> trim(prd_nm, ' ')) FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info', 'prd_line', count(*) FILTER (WHERE prd_line <> trim(prd_line, ' ')) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', count(*) FILTER (WHERE sls_ord_num <> trim(sls_ord_num, ' ')) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', count(*) FILTER (WHERE sls_prd_key <> trim(sls_prd_key, ' ')) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', 'cid', count(*) FILTER (WHERE cid <> trim(cid, ' ')) FROM erp_cust_az12
UNION ALL SELECT 'erp_cust_az12', 'gen', count(*) FILTER (WHERE gen <> trim(gen, ' ')) FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', 'cid', count(*) FILTER (WHERE cid <> trim(cid, ' ')) FROM erp_loc_a101
UNION ALL SELECT 'erp_loc_a101', 'cntry', count(*) FILTER (WHERE cntry <> trim(cntry, ' ')) FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', 'id', count(*) FILTER (WHERE id <> trim(id, ' ')) FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', count(*) FILTER (WHERE cat <> trim(cat, ' ')) FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', count(*) FILTER (WHERE subcat <> trim(subcat, ' ')) FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', count(*) FILTER (WHERE maintenance <> trim(maintenance, ' ')) FROM erp_px_cat_g1v2
