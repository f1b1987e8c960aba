-- All sales of one customer, one product and one country.
WITH hits AS (
  SELECT 'customer_id' AS attribute, '1000000' AS value, customer_key, NULL AS product_key
  FROM {dim_customers} c WHERE customer_id = 1000000
  UNION ALL SELECT 'country', 'Brazil', customer_key, NULL FROM {dim_customers} c WHERE country = 'Brazil'
  UNION ALL SELECT 'product_number', 'DF00-00003', NULL, product_key FROM {dim_products} p WHERE product_number = 'DF00-00003'
)
SELECT h.attribute, h.value, f.order_number, f.product_key, f.customer_key, f.order_date, f.shipping_date, f.due_date,
       f.sales_amount, f.quantity, f.price
FROM {fact_sales} f JOIN hits h ON f.customer_key = h.customer_key OR f.product_key = h.product_key
