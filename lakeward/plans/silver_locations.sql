-- Locations with dashes removed from ids and countries standardised.
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'Unknown'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany' ELSE cntry END AS cntry,
       _bronze_loaded_at, TIMESTAMP '2025-01-07 00:00:00' AS _silver_loaded_at, 'ERP' AS _source_system
FROM erp_loc_a101
