-- Sales by country for female, married customers.
SELECT country, count(DISTINCT customer_key) AS customers, count(*) AS lines,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount_total
FROM {star_join} s
WHERE gender = 'Female' AND marital_status = 'Married'
GROUP BY country
