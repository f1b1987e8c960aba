-- The dimension built from the bucketed tables equals the customer dimension.
SELECT * FROM {dim_customers} d
