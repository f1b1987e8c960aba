-- Sales lines with parsed yyyymmdd dates and amount and price repaired from raw values.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
            ELSE strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE END AS sls_order_dt,
       CASE WHEN sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
            ELSE strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d')::DATE END AS sls_ship_dt,
       CASE WHEN sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL
            ELSE strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d')::DATE END AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR (sls_quantity * abs(sls_price) IS NOT NULL AND sls_quantity * abs(sls_price) <> sls_sales)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(CASE WHEN sls_quantity = 0 THEN NULL ELSE trunc(sls_sales / sls_quantity) END AS INTEGER)
            ELSE sls_price END AS sls_price,
       _bronze_loaded_at, TIMESTAMP '2025-01-07 00:00:00' AS _silver_loaded_at, 'CRM' AS _source_system
FROM crm_sales_details
