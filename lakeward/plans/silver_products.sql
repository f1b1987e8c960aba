-- Valid product rows with split keys, decoded lines and end dates from the next version.
WITH kept AS (
  SELECT prd_id,
         substr(trim(prd_key, ' '), 7) AS prd_key,
         trim(prd_nm, ' ') AS prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS prd_line,
         prd_start_dt, _bronze_loaded_at,
         replace(substr(trim(prd_key, ' '), 1, 5), '-', '_') AS cat_id
  FROM crm_prd_info
  WHERE prd_id IS NOT NULL AND prd_key IS NOT NULL AND length(trim(prd_key, ' ')) >= 7
)
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       (lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST)) - 1 AS prd_end_dt,
       _bronze_loaded_at, TIMESTAMP '2025-01-07 00:00:00' AS _silver_loaded_at, 'CRM' AS _source_system, cat_id
FROM kept
