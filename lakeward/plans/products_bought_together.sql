-- Pairs of products that share an order, with their lift over chance.
WITH l AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details
           WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
h AS (SELECT p, count(*) AS n FROM l GROUP BY p),
t AS (SELECT a.p AS pa, b.p AS pb, count(*) AS n FROM l a JOIN l b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT pa AS product_a, pb AS product_b, ha.n AS orders_a, hb.n AS orders_b, t.n AS orders_together,
       t.n::DOUBLE * (SELECT count(DISTINCT o) FROM l) / (ha.n::DOUBLE * hb.n) AS lift
FROM t JOIN h ha ON ha.p = pa JOIN h hb ON hb.p = pb
