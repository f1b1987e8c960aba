-- Demographics with one leading NAS removed, future birth dates nulled, gender conformed.
SELECT CASE WHEN cid LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2025-01-07' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'Unknown' END AS gen,
       _bronze_loaded_at, TIMESTAMP '2025-01-07 00:00:00' AS _silver_loaded_at, 'ERP' AS _source_system
FROM erp_cust_az12
