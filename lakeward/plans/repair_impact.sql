-- Per order month, amounts and prices changed by the silver repairs, with raw and clean totals.
WITH r AS (SELECT row_number() OVER () AS line_no, * FROM crm_sales_details),
c AS (
  SELECT line_no,
         CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
              ELSE strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE END AS order_date,
         sls_sales AS raw_sales, sls_price AS raw_price,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR (sls_quantity * abs(sls_price) IS NOT NULL AND sls_quantity * abs(sls_price) <> sls_sales)
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS clean_sales,
         CASE WHEN sls_price IS NULL OR sls_price <= 0
              THEN CAST(CASE WHEN sls_quantity = 0 THEN NULL ELSE trunc(sls_sales / sls_quantity) END AS INTEGER)
              ELSE sls_price END AS clean_price
  FROM r
)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE clean_sales IS DISTINCT FROM raw_sales) AS amount_changed,
       count(*) FILTER (WHERE clean_price IS DISTINCT FROM raw_price) AS price_changed,
       CAST(coalesce(sum(raw_sales), 0) AS BIGINT) AS raw_amount_total,
       CAST(coalesce(sum(clean_sales), 0) AS BIGINT) AS clean_amount_total
FROM c GROUP BY 1
