-- Bill-of-materials cost per product over parts that exist.
WITH el AS (SELECT product_id, x.part_id AS part_id, x.quantity AS quantity
            FROM (SELECT product_id, unnest(parts) AS x FROM product))
SELECT el.product_id, CAST(sum(el.quantity * c.price) AS DECIMAL(38, 2)) AS total_part_cost
FROM el JOIN component c ON c.part_id = el.part_id
GROUP BY el.product_id
