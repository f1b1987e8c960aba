-- Fact rows with an order date in the first quarter of 2023.
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
FROM {fact_sales} f WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
