-- Customers by month of first order, with how many order again in each later month.
WITH f AS {fact_sales},
a AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS order_month
      FROM f WHERE customer_key <> -1 AND order_date IS NOT NULL),
c AS (SELECT customer_key, min(order_month) AS cohort_month FROM a GROUP BY customer_key),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, a.order_month,
       CAST((year(a.order_month) - year(c.cohort_month)) * 12 + month(a.order_month) - month(c.cohort_month) AS INTEGER)
         AS months_since_first,
       count(*) AS customers, s.cohort_size
FROM a JOIN c USING (customer_key) JOIN s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.order_month, s.cohort_size
