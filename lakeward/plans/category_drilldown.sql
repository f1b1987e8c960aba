-- Totals at four levels: grand total, category, subcategory, product line.
WITH s AS {star_join}
SELECT 0 AS grouping_level, NULL::VARCHAR AS category, NULL::VARCHAR AS subcategory, NULL::VARCHAR AS product_line,
       count(*) AS lines, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount_total,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_total FROM s
UNION ALL
SELECT 1, category, NULL, NULL, count(*), CAST(coalesce(sum(sales_amount), 0) AS BIGINT),
       CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM s GROUP BY category
UNION ALL
SELECT 2, category, subcategory, NULL, count(*), CAST(coalesce(sum(sales_amount), 0) AS BIGINT),
       CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM s GROUP BY category, subcategory
UNION ALL
SELECT 3, category, subcategory, product_line, count(*), CAST(coalesce(sum(sales_amount), 0) AS BIGINT),
       CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM s GROUP BY category, subcategory, product_line
