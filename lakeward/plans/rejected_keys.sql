-- Rows silver drops for missing or malformed keys, with the reason.
SELECT 'crm_cust_info' AS source_table, 'null_id' AS reason, cst_id AS id, cst_key AS business_key, _bronze_loaded_at
FROM crm_cust_info WHERE cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info', CASE WHEN prd_id IS NULL THEN 'null_id' WHEN prd_key IS NULL THEN 'null_key' ELSE 'short_key' END,
       prd_id, prd_key, _bronze_loaded_at
FROM crm_prd_info
WHERE prd_id IS NULL OR prd_key IS NULL OR length(trim(prd_key, ' ')) < 7
