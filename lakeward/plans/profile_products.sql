-- Key health, whitespace, bad costs, line domain, inverted dates and key formats of raw products.
WITH k AS (
  SELECT replace(substr(trim(prd_key, ' '), 1, 5), '-', '_') AS cat, substr(trim(prd_key, ' '), 7) AS num
  FROM crm_prd_info WHERE length(trim(prd_key, ' ')) >= 7
)
SELECT 'key_total' AS probe, 'prd_id' AS column_name, NULL::VARCHAR AS value, count(*) AS n FROM crm_prd_info
UNION ALL SELECT 'key_distinct', 'prd_id', NULL, count(DISTINCT prd_id) FROM crm_prd_info
UNION ALL SELECT 'key_duplicates', 'prd_id', NULL, count(*) - count(DISTINCT prd_id) FROM crm_prd_info
UNION ALL SELECT 'key_nulls', 'prd_id', NULL, count(*) FILTER (WHERE prd_id IS NULL) FROM crm_prd_info
UNION ALL SELECT 'whitespace', 'prd_key', NULL, count(*) FILTER (WHERE prd_key <> trim(prd_key, ' ')) FROM crm_prd_info
UNION ALL SELECT 'whitespace', 'prd_nm', NULL, count(*) FILTER (WHERE prd_nm <> trim(prd_nm, ' ')) FROM crm_prd_info
UNION ALL SELECT 'whitespace', 'prd_line', NULL, count(*) FILTER (WHERE prd_line <> trim(prd_line, ' ')) FROM crm_prd_info
UNION ALL SELECT 'bad_cost', 'prd_cost', NULL, count(*) FILTER (WHERE prd_cost IS NULL OR prd_cost < 0) FROM crm_prd_info
UNION ALL SELECT 'inverted_dates', 'prd_end_dt', NULL, count(*) FILTER (WHERE prd_end_dt < prd_start_dt) FROM crm_prd_info
UNION ALL SELECT 'domain', 'prd_line', prd_line, count(*) FROM crm_prd_info GROUP BY prd_line
UNION ALL SELECT 'unknown_category', 'prd_key', NULL, count(*) FROM k
          WHERE NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 c WHERE c.id = k.cat)
UNION ALL SELECT 'unsold_product', 'prd_key', NULL, count(*) FROM k
          WHERE NOT EXISTS (SELECT 1 FROM crm_sales_details s WHERE s.sls_prd_key = k.num)
