-- List price less bill-of-materials cost per product.
WITH el AS (SELECT product_id, x.part_id AS part_id, x.quantity AS quantity FROM (SELECT product_id, unnest(parts) AS x FROM product)),
v4 AS (SELECT el.product_id, sum(el.quantity * c.price) AS total_part_cost
       FROM el JOIN component c ON c.part_id = el.part_id GROUP BY el.product_id)
SELECT p.product_id, p.list_price, CAST(coalesce(v4.total_part_cost, 0) AS DECIMAL(38, 2)) AS part_cost,
       CAST(p.list_price - coalesce(v4.total_part_cost, 0) AS DECIMAL(38, 2)) AS margin
FROM product p LEFT JOIN v4 ON v4.product_id = p.product_id
