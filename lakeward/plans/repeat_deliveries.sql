-- Per weekly load: lines whose (order number, product number) arrived in an earlier load.
WITH f AS (
  SELECT sls_ord_num, sls_prd_key, min(_bronze_loaded_at) AS first_load FROM crm_sales_details
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL GROUP BY 1, 2
)
SELECT s._bronze_loaded_at AS load_ts, count(*) AS lines,
       count(*) FILTER (WHERE s._bronze_loaded_at > f.first_load) AS repeated_lines,
       count(*) FILTER (WHERE s.sls_ord_num IS NULL OR s.sls_prd_key IS NULL) AS unkeyed_lines
FROM crm_sales_details s LEFT JOIN f ON s.sls_ord_num = f.sls_ord_num AND s.sls_prd_key = f.sls_prd_key
GROUP BY s._bronze_loaded_at
