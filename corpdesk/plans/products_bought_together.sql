-- Pairs of products that share a sale, with the number of such sales and their lift.
WITH b AS (SELECT DISTINCT sale_id, product_id FROM sale_product),
held AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS sales
          FROM b AS x JOIN b AS y ON x.sale_id = y.sale_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, sales,
       sales::DOUBLE * (SELECT count(DISTINCT sale_id) FROM sale_product) / (ha.n::DOUBLE * hb.n) AS lift
FROM pairs JOIN held AS ha ON ha.product_id = product_a JOIN held AS hb ON hb.product_id = product_b
