-- Orphans, date anomalies, quantity domain, bad measures and amount identity of raw sales.
WITH s AS (SELECT * FROM crm_sales_details), p AS {silver_products}, c AS {silver_customers},
d AS (
  SELECT 'sls_order_dt' AS col, sls_order_dt AS v FROM s
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM s
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM s
)
SELECT 'orphan' AS probe, 'sls_prd_key' AS column_name, NULL::VARCHAR AS value,
       (SELECT count(*) FROM s WHERE sls_prd_key NOT IN (SELECT prd_key FROM p)) AS n
UNION ALL SELECT 'orphan', 'sls_cust_id', NULL, (SELECT count(*) FROM s WHERE sls_cust_id NOT IN (SELECT cst_id FROM c))
UNION ALL SELECT 'order_after_ship', 'sls_order_dt', NULL, (SELECT count(*) FROM s WHERE sls_order_dt > sls_ship_dt)
UNION ALL SELECT 'non_positive', col, NULL, count(*) FILTER (WHERE v <= 0) FROM d GROUP BY col
UNION ALL SELECT 'not_8_digits', col, NULL, count(*) FILTER (WHERE length(CAST(v AS VARCHAR)) <> 8) FROM d GROUP BY col
UNION ALL SELECT 'null', col, NULL, count(*) FILTER (WHERE v IS NULL) FROM d GROUP BY col
UNION ALL SELECT 'bad_value', col, CAST(v AS VARCHAR), count(*) FROM d WHERE length(CAST(v AS VARCHAR)) <> 8 GROUP BY col, v
UNION ALL SELECT 'non_positive_prefix', 'sls_order_dt', substr(CAST(sls_order_dt AS VARCHAR), 1, 4), count(*) FROM s
          WHERE sls_order_dt <= 0 GROUP BY 3
UNION ALL SELECT 'domain', 'sls_quantity', CAST(sls_quantity AS VARCHAR), count(*) FROM s GROUP BY sls_quantity
UNION ALL SELECT 'bad_measure', 'sls_sales', NULL, (SELECT count(*) FROM s WHERE sls_sales IS NULL OR sls_sales <= 0)
UNION ALL SELECT 'bad_measure', 'sls_quantity', NULL, (SELECT count(*) FROM s WHERE sls_quantity IS NULL OR sls_quantity <= 0)
UNION ALL SELECT 'bad_measure', 'sls_price', NULL, (SELECT count(*) FROM s WHERE sls_price IS NULL OR sls_price <= 0)
UNION ALL SELECT 'identity', 'sls_sales', NULL,
          (SELECT count(*) FROM s WHERE sls_sales <> abs(sls_quantity) * abs(sls_price))
