-- Customer versions ranked within cst_id (NULL ids form one group); rank 1 is kept, the rest listed.
WITH r AS (
  SELECT cst_id, cst_key, cst_create_date, _bronze_loaded_at,
         CAST(row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS FIRST,
              _bronze_loaded_at DESC NULLS FIRST, cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST,
              cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS INTEGER) AS version_rank
  FROM crm_cust_info
)
SELECT * FROM r WHERE version_rank > 1
