-- Distinct current product numbers per subcategory, sorted and joined with ', '.
WITH dp AS {dim_products},
d AS (SELECT DISTINCT category, subcategory, product_number FROM dp)
SELECT category, subcategory, count(product_number) AS product_count,
       CASE WHEN count(product_number) > 0
            THEN string_agg(product_number, ', ' ORDER BY product_number COLLATE "C") END AS product_numbers
FROM d GROUP BY category, subcategory
