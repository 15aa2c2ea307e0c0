-- Type group with the highest revenue less quantity times the product's part cost.
WITH lines AS (SELECT DISTINCT sale_id, product_id, quantity, unit_price FROM sale_product),
el AS (SELECT product_id, x.part_id AS part_id, x.quantity AS quantity FROM (SELECT product_id, unnest(parts) AS x FROM product)),
v4 AS (SELECT el.product_id, sum(el.quantity * c.price) AS total_part_cost
       FROM el JOIN component c ON c.part_id = el.part_id GROUP BY el.product_id),
t AS (SELECT p.product_type, strip_accents(lower(p.product_type)) AS k,
             l.quantity * l.unit_price AS rev, l.quantity * v4.total_part_cost AS cost
      FROM lines l JOIN product p ON p.product_id = l.product_id LEFT JOIN v4 ON v4.product_id = l.product_id),
g AS (SELECT min(product_type) AS product_type, sum(rev) AS revenue, sum(cost) AS cost FROM t GROUP BY k)
SELECT product_type, CAST(revenue - coalesce(cost, 0) AS DECIMAL(38, 2)) AS profit
FROM g ORDER BY profit DESC NULLS LAST, product_type ASC NULLS LAST LIMIT 1
