-- Line quantity times part quantity, summed per month and part, and priced.
WITH l AS (SELECT DISTINCT * FROM sale_product),
pp AS (SELECT product_id, x.part_id AS part_id, sum(x.quantity) AS quantity
       FROM (SELECT product_id, unnest(parts) AS x FROM product) WHERE x.part_id IS NOT NULL GROUP BY ALL),
u AS (SELECT date_trunc('month', s.sale_date)::DATE AS month, pp.part_id, sum(l.quantity * pp.quantity) AS quantity
      FROM l JOIN sales_history AS s USING (sale_id) JOIN pp USING (product_id) GROUP BY ALL)
SELECT u.month, u.part_id, u.quantity, (u.quantity * c.price)::DECIMAL(38, 2) AS cost FROM u LEFT JOIN component AS c USING (part_id)
