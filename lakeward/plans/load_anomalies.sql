-- NULLs and rows per load and column, against the median of the eight loads before.
WITH measures AS (
  SELECT 'crm_cust_info' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_bronze_loaded_at AS DATE) AS load_day,
         count(*) AS "rows", count(*) FILTER (cst_id IS NULL) AS cst_id, count(*) FILTER (cst_key IS NULL) AS cst_key,
         count(*) FILTER (cst_firstname IS NULL) AS cst_firstname,
         count(*) FILTER (cst_lastname IS NULL) AS cst_lastname,
         count(*) FILTER (cst_marital_status IS NULL) AS cst_marital_status,
         count(*) FILTER (cst_gndr IS NULL) AS cst_gndr, count(*) FILTER (cst_create_date IS NULL) AS cst_create_date
    FROM crm_cust_info GROUP BY 1) ON COLUMNS(* EXCLUDE load_day) INTO NAME measure VALUE n)
  UNION ALL
  SELECT 'crm_prd_info' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_bronze_loaded_at AS DATE) AS load_day,
         count(*) AS "rows", count(*) FILTER (prd_id IS NULL) AS prd_id, count(*) FILTER (prd_key IS NULL) AS prd_key,
         count(*) FILTER (prd_nm IS NULL) AS prd_nm, count(*) FILTER (prd_cost IS NULL) AS prd_cost,
         count(*) FILTER (prd_line IS NULL) AS prd_line, count(*) FILTER (prd_start_dt IS NULL) AS prd_start_dt,
         count(*) FILTER (prd_end_dt IS NULL) AS prd_end_dt
    FROM crm_prd_info GROUP BY 1) ON COLUMNS(* EXCLUDE load_day) INTO NAME measure VALUE n)
  UNION ALL
  SELECT 'crm_sales_details' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_bronze_loaded_at AS DATE) AS load_day,
         count(*) AS "rows", count(*) FILTER (sls_ord_num IS NULL) AS sls_ord_num,
         count(*) FILTER (sls_prd_key IS NULL) AS sls_prd_key, count(*) FILTER (sls_cust_id IS NULL) AS sls_cust_id,
         count(*) FILTER (sls_order_dt IS NULL) AS sls_order_dt, count(*) FILTER (sls_ship_dt IS NULL) AS sls_ship_dt,
         count(*) FILTER (sls_due_dt IS NULL) AS sls_due_dt, count(*) FILTER (sls_sales IS NULL) AS sls_sales,
         count(*) FILTER (sls_quantity IS NULL) AS sls_quantity, count(*) FILTER (sls_price IS NULL) AS sls_price
    FROM crm_sales_details GROUP BY 1) ON COLUMNS(* EXCLUDE load_day) INTO NAME measure VALUE n)
  UNION ALL
  SELECT 'erp_cust_az12' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_bronze_loaded_at AS DATE) AS load_day,
         count(*) AS "rows", count(*) FILTER (cid IS NULL) AS cid, count(*) FILTER (bdate IS NULL) AS bdate,
         count(*) FILTER (gen IS NULL) AS gen
    FROM erp_cust_az12 GROUP BY 1) ON COLUMNS(* EXCLUDE load_day) INTO NAME measure VALUE n)
  UNION ALL
  SELECT 'erp_loc_a101' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_bronze_loaded_at AS DATE) AS load_day,
         count(*) AS "rows", count(*) FILTER (cid IS NULL) AS cid, count(*) FILTER (cntry IS NULL) AS cntry
    FROM erp_loc_a101 GROUP BY 1) ON COLUMNS(* EXCLUDE load_day) INTO NAME measure VALUE n)
), days AS (SELECT DISTINCT load_day FROM measures WHERE n > 0),
kinds AS (SELECT DISTINCT table_name, measure FROM measures),
filled AS (
  SELECT k.table_name, d.load_day, k.measure, coalesce(m.n, 0) AS value
  FROM days d CROSS JOIN kinds k
  LEFT JOIN measures m ON m.table_name = k.table_name AND m.measure = k.measure AND m.load_day = d.load_day
), compared AS (
  SELECT *, CASE WHEN count(*) OVER w = 8 THEN median(value) OVER w END AS expected
  FROM filled WINDOW w AS (PARTITION BY table_name, measure ORDER BY load_day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT table_name, load_day, measure, value, CAST(expected AS DOUBLE) AS expected,
  coalesce(abs(value - expected) > expected / 2 AND abs(value - expected) > 10, false) AS alarm
FROM compared
