-- Current product versions with their category, numbered 1..N.
WITH p AS {silver_products}, k AS {silver_categories},
j AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, p.prd_cost AS cost,
         p.prd_line AS product_line, p.prd_start_dt AS start_date, k.maintenance
  FROM p LEFT JOIN k ON p.cat_id = k.id
  WHERE p.prd_end_dt IS NULL
)
SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS LAST, product_number ASC NULLS LAST,
                                product_id ASC NULLS LAST, category ASC NULLS LAST,
                                subcategory ASC NULLS LAST) AS BIGINT) AS product_key,
       product_id, product_number, product_name, category_id, category, subcategory, cost,
       product_line, start_date, maintenance, TIMESTAMPTZ '2025-01-07 00:00:00+00' AS _gold_processed_at,
       'CRM + ERP' AS _source_system
FROM j
