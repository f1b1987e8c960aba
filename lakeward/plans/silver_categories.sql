-- Categories copied unchanged with lineage.
SELECT id, cat, subcat, maintenance, _bronze_loaded_at,
       TIMESTAMP '2025-01-07 00:00:00' AS _silver_loaded_at, 'ERP' AS _source_system
FROM erp_px_cat_g1v2
