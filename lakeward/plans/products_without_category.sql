-- Cleaned products whose category id is NOT IN the category table (SQL NULL rules).
SELECT * FROM {silver_products} p WHERE cat_id NOT IN (SELECT id FROM erp_px_cat_g1v2)
