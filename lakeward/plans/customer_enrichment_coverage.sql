-- How ERP demographics and locations attach to CRM customers.
WITH c AS {silver_customers}, d AS {silver_demographics}, l AS {silver_locations},
dm AS (SELECT c.cst_key, (SELECT count(*) FROM d WHERE d.cid = c.cst_key) AS n FROM c),
lm AS (SELECT c.cst_key, (SELECT count(*) FROM l WHERE l.cid = c.cst_key) AS n FROM c)
SELECT 'demographics' AS source, (SELECT count(*) FROM c) AS customers,
       (SELECT count(*) FROM dm WHERE n >= 1) AS matched_customers,
       (SELECT count(*) FROM dm WHERE n >= 2) AS multi_matched_customers,
       (SELECT count(*) FROM d WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.cst_key = d.cid)) AS orphan_rows,
       CASE WHEN (SELECT count(*) FROM c) > 0
            THEN (SELECT count(*) FROM dm WHERE n >= 1)::DOUBLE / (SELECT count(*) FROM c) END AS match_rate
UNION ALL
SELECT 'locations', (SELECT count(*) FROM c), (SELECT count(*) FROM lm WHERE n >= 1),
       (SELECT count(*) FROM lm WHERE n >= 2),
       (SELECT count(*) FROM l WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.cst_key = l.cid)),
       CASE WHEN (SELECT count(*) FROM c) > 0
            THEN (SELECT count(*) FROM lm WHERE n >= 1)::DOUBLE / (SELECT count(*) FROM c) END
