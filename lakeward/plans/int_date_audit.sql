-- Distinct integer dates whose decimal text is not 8 characters, per column.
SELECT 'sls_order_dt' AS column_name, sls_order_dt AS raw_value, count(*) AS n FROM crm_sales_details
WHERE sls_order_dt IS NOT NULL AND length(CAST(sls_order_dt AS VARCHAR)) <> 8 GROUP BY sls_order_dt
UNION ALL SELECT 'sls_ship_dt', sls_ship_dt, count(*) FROM crm_sales_details
WHERE sls_ship_dt IS NOT NULL AND length(CAST(sls_ship_dt AS VARCHAR)) <> 8 GROUP BY sls_ship_dt
UNION ALL SELECT 'sls_due_dt', sls_due_dt, count(*) FROM crm_sales_details
WHERE sls_due_dt IS NOT NULL AND length(CAST(sls_due_dt AS VARCHAR)) <> 8 GROUP BY sls_due_dt
