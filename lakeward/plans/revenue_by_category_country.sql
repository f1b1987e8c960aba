-- Revenue by product category and customer country over the star.
SELECT category, country, count(*) AS lines,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount_total,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_total
FROM {star_join} s
GROUP BY category, country
