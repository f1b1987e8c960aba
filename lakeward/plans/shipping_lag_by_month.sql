-- Shipping delay per order month.
WITH f AS {fact_sales},
l AS (SELECT date_trunc('month', order_date)::DATE AS order_month, shipping_date - order_date AS lag
      FROM f WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL)
SELECT order_month, count(*) AS lines, avg(lag)::DOUBLE AS avg_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag < 0) AS negative_lag_lines,
       (count(*) FILTER (WHERE lag > 7))::DOUBLE / count(*) AS slow_share
FROM l GROUP BY order_month
