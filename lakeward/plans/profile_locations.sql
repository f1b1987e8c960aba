-- Ids that match no customer once dashes are removed, and the raw country domain.
WITH c AS {silver_customers}
SELECT 'unmatched_after_strip' AS probe, 'cid' AS column_name, NULL::VARCHAR AS value,
       (SELECT count(*) FROM erp_loc_a101 l WHERE cid IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM c WHERE c.cst_key = replace(l.cid, '-', ''))) AS n
UNION ALL SELECT 'domain', 'cntry', cntry, count(*) FROM erp_loc_a101 GROUP BY cntry
