-- Latest version per non-NULL cst_id, names trimmed of spaces, codes decoded.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS FIRST, _bronze_loaded_at DESC NULLS FIRST,
             cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
             cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
)
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS cst_gndr,
       cst_create_date, _bronze_loaded_at,
       TIMESTAMP '2025-01-07 00:00:00' AS _silver_loaded_at, 'CRM' AS _source_system
FROM ranked WHERE rn = 1
