-- Key health, repeated ids, superseded versions, whitespace and code domains of raw customers.
SELECT 'key_total' AS probe, 'cst_id' AS column_name, NULL::VARCHAR AS value, count(*) AS n FROM crm_cust_info
UNION ALL SELECT 'key_distinct', 'cst_id', NULL, count(DISTINCT cst_id) FROM crm_cust_info
UNION ALL SELECT 'key_duplicates', 'cst_id', NULL, count(*) - count(DISTINCT cst_id) FROM crm_cust_info
UNION ALL SELECT 'key_nulls', 'cst_id', NULL, count(*) FILTER (WHERE cst_id IS NULL) FROM crm_cust_info
UNION ALL SELECT 'duplicate_key', 'cst_id', CAST(cst_id AS VARCHAR), count(*) FROM crm_cust_info
          GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL SELECT 'superseded', 'cst_id', NULL, count(*) FROM {superseded_customers} s
UNION ALL SELECT 'whitespace', 'cst_key', NULL, count(*) FILTER (WHERE cst_key <> trim(cst_key, ' ')) FROM crm_cust_info
UNION ALL SELECT 'whitespace', 'cst_firstname', NULL, count(*) FILTER (WHERE cst_firstname <> trim(cst_firstname, ' ')) FROM crm_cust_info
UNION ALL SELECT 'whitespace', 'cst_lastname', NULL, count(*) FILTER (WHERE cst_lastname <> trim(cst_lastname, ' ')) FROM crm_cust_info
UNION ALL SELECT 'whitespace', 'cst_marital_status', NULL, count(*) FILTER (WHERE cst_marital_status <> trim(cst_marital_status, ' ')) FROM crm_cust_info
UNION ALL SELECT 'whitespace', 'cst_gndr', NULL, count(*) FILTER (WHERE cst_gndr <> trim(cst_gndr, ' ')) FROM crm_cust_info
UNION ALL SELECT 'domain', 'cst_marital_status', cst_marital_status, count(*) FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL SELECT 'domain', 'cst_gndr', cst_gndr, count(*) FROM crm_cust_info GROUP BY cst_gndr
