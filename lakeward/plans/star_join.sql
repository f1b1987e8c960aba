-- Every fact row with its product and customer attributes.
WITH f AS {fact_sales}, dp AS {dim_products}, dc AS {dim_customers}
SELECT f.order_number, f.order_date, f.sales_amount, f.quantity, f.price, f.product_key,
       dp.product_number, dp.product_name, dp.category, dp.subcategory, dp.product_line,
       f.customer_key, dc.customer_id, dc.country, dc.gender, dc.marital_status
FROM f LEFT JOIN dp ON f.product_key = dp.product_key LEFT JOIN dc ON f.customer_key = dc.customer_key
