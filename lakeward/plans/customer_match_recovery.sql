-- ERP ids that equal no customer key, with the only customer whose id is the same but for form.
WITH c AS (SELECT cst_id, cst_key, regexp_replace(replace(upper(trim(cst_key, ' ')), '-', ''), '^(NAS)+', '') AS k
           FROM {silver_customers}),
e AS (SELECT 'demographics' AS source, cid FROM {silver_demographics}
      UNION ALL SELECT 'locations', cid FROM {silver_locations}),
u AS (SELECT source, cid, count(*) AS row_count,
             regexp_replace(replace(upper(trim(cid, ' ')), '-', ''), '^(NAS)+', '') AS k
      FROM e WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.cst_key = e.cid) GROUP BY source, cid)
SELECT source, cid, any_value(row_count) AS row_count, count(c.cst_id) AS candidates,
       CASE WHEN count(c.cst_id) = 1 THEN min(c.cst_id) END AS cst_id,
       CASE WHEN count(c.cst_id) = 1 THEN min(c.cst_key) END AS cst_key
FROM u LEFT JOIN c ON c.k = u.k AND u.k <> '' GROUP BY source, cid
