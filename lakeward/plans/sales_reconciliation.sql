-- Rows, orders, amount totals and NULL amounts at bronze, silver and gold.
SELECT 'bronze' AS layer, count(*) AS rows, count(DISTINCT sls_ord_num) AS orders,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount_total,
       count(*) FILTER (WHERE sls_sales IS NULL) AS null_amount_rows FROM crm_sales_details
UNION ALL
SELECT 'silver', count(*), count(DISTINCT sls_ord_num), CAST(coalesce(sum(sls_sales), 0) AS BIGINT),
       count(*) FILTER (WHERE sls_sales IS NULL) FROM {silver_sales} s
UNION ALL
SELECT 'gold', count(*), count(DISTINCT order_number), CAST(coalesce(sum(sales_amount), 0) AS BIGINT),
       count(*) FILTER (WHERE sales_amount IS NULL) FROM {fact_sales} f
