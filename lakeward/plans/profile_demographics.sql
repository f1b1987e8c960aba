-- Key matches before and after prefix removal, prefix split, birth dates and gender spellings.
WITH c AS {silver_customers}
SELECT 'unmatched_raw' AS probe, 'cid' AS column_name, NULL::VARCHAR AS value,
       (SELECT count(*) FROM erp_cust_az12 e WHERE cid IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM c WHERE c.cst_key = e.cid)) AS n
UNION ALL SELECT 'matched_after_strip', 'cid', NULL, (SELECT count(*) FROM erp_cust_az12 e WHERE cid LIKE 'NAS%'
          AND EXISTS (SELECT 1 FROM c WHERE c.cst_key = substr(e.cid, 4)))
UNION ALL SELECT 'prefix', 'cid', 'NAS', (SELECT count(*) FROM erp_cust_az12 WHERE cid LIKE 'NAS%')
UNION ALL SELECT 'prefix', 'cid', 'other', (SELECT count(*) FROM erp_cust_az12 WHERE cid IS NOT NULL AND cid NOT LIKE 'NAS%')
UNION ALL SELECT 'future_date', 'bdate', NULL, (SELECT count(*) FROM erp_cust_az12 WHERE bdate > DATE '2025-01-07')
UNION ALL SELECT 'null_date', 'bdate', NULL, (SELECT count(*) FROM erp_cust_az12 WHERE bdate IS NULL)
UNION ALL SELECT 'frequency', 'gen', coalesce(nullif(trim(gen, ' '), ''), '[empty or whitespace]'), count(*)
          FROM erp_cust_az12 GROUP BY 3
