-- Per weekly load: lines, lines more than 14 days late, unknown order dates, share and largest lag.
WITH s AS (
  SELECT _bronze_loaded_at AS load_ts,
         CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
              THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE END AS od
  FROM crm_sales_details
)
SELECT load_ts, count(*) AS lines,
       count(*) FILTER (WHERE CAST(load_ts AS DATE) - od > 14) AS late_lines,
       count(*) FILTER (WHERE od IS NULL) AS unknown_date_lines,
       (count(*) FILTER (WHERE CAST(load_ts AS DATE) - od > 14))::DOUBLE / count(*) AS late_share,
       CAST(max(CAST(load_ts AS DATE) - od) AS INTEGER) AS max_lag_days
FROM s GROUP BY load_ts
