-- One row per stored month partition (NULL month for NULL order dates).
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount_total
FROM {fact_sales} f GROUP BY 1
