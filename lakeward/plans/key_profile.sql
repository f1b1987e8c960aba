-- Rows, distinct non-NULL values, duplicates and NULLs of each extract's identifying column.
SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS total_rows, count(DISTINCT cst_id) AS distinct_values,
       count(*) - count(DISTINCT cst_id) AS duplicates, count(*) FILTER (WHERE cst_id IS NULL) AS null_rows FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', 'prd_id', count(*), count(DISTINCT prd_id), count(*) - count(DISTINCT prd_id),
       count(*) FILTER (WHERE prd_id IS NULL) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', count(*), count(DISTINCT sls_ord_num), count(*) - count(DISTINCT sls_ord_num),
       count(*) FILTER (WHERE sls_ord_num IS NULL) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', 'cid', count(*), count(DISTINCT cid), count(*) - count(DISTINCT cid),
       count(*) FILTER (WHERE cid IS NULL) FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', 'cid', count(*), count(DISTINCT cid), count(*) - count(DISTINCT cid),
       count(*) FILTER (WHERE cid IS NULL) FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', 'id', count(*), count(DISTINCT id), count(*) - count(DISTINCT id),
       count(*) FILTER (WHERE id IS NULL) FROM erp_px_cat_g1v2
