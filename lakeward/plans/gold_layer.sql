-- The published fact read back equals the fact built from the same refresh.
SELECT * FROM {fact_sales} f
