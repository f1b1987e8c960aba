-- Trimmed code values per column with counts and frequency ranks; NULL and blank share a label.
WITH v AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS raw FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
  UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
  UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
), c AS (
  SELECT table_name, column_name, coalesce(nullif(trim(raw, ' '), ''), '[empty or whitespace]') AS value, count(*) AS n
  FROM v GROUP BY 1, 2, 3
)
SELECT table_name, column_name, value, n,
       CAST(rank() OVER (PARTITION BY table_name, column_name ORDER BY n DESC) AS INTEGER) AS freq_rank
FROM c
