-- Raw sales lines whose product number is NOT IN the cleaned product keys (SQL NULL rules).
SELECT * FROM crm_sales_details WHERE sls_prd_key NOT IN (SELECT prd_key FROM {silver_products})
