-- Category ids no product uses, the raw domains of three columns, and outer spaces.
WITH p AS {silver_products}
SELECT 'unused_category' AS probe, 'id' AS column_name, id AS value, count(*) AS n FROM erp_px_cat_g1v2 k
       WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p WHERE p.cat_id = k.id) GROUP BY id
UNION ALL SELECT 'domain', 'cat', cat, count(*) FROM erp_px_cat_g1v2 GROUP BY cat
UNION ALL SELECT 'domain', 'subcat', subcat, count(*) FROM erp_px_cat_g1v2 GROUP BY subcat
UNION ALL SELECT 'domain', 'maintenance', maintenance, count(*) FROM erp_px_cat_g1v2 GROUP BY maintenance
UNION ALL SELECT 'whitespace', 'id', NULL, count(*) FILTER (WHERE id <> trim(id, ' ')) FROM erp_px_cat_g1v2
UNION ALL SELECT 'whitespace', 'cat', NULL, count(*) FILTER (WHERE cat <> trim(cat, ' ')) FROM erp_px_cat_g1v2
UNION ALL SELECT 'whitespace', 'subcat', NULL, count(*) FILTER (WHERE subcat <> trim(subcat, ' ')) FROM erp_px_cat_g1v2
UNION ALL SELECT 'whitespace', 'maintenance', NULL, count(*) FILTER (WHERE maintenance <> trim(maintenance, ' ')) FROM erp_px_cat_g1v2
