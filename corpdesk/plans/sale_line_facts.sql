-- Sale lines with the facts of their sale, seller's department, product type, revenue and cost.
WITH el AS (SELECT employee_id, x.department_id AS department_id, x.start_date AS s, x.end_date AS e
            FROM (SELECT employee_id, unnest(departments) AS x FROM employee) WHERE x.department_id IS NOT NULL),
a AS (SELECT employee_id, department_id, min(s) AS s, CASE WHEN bool_or(e IS NULL) THEN NULL ELSE max(e) END AS e FROM el GROUP BY ALL),
booked AS (SELECT h.sale_id, arg_min(a.department_id, (-(a.s - DATE '1970-01-01'), a.department_id)) AS department_id
           FROM sales_history AS h JOIN a ON a.employee_id = h.employee_id AND a.s <= h.sale_date AND (a.e IS NULL OR a.e >= h.sale_date)
           GROUP BY h.sale_id),
types AS (SELECT lower(strip_accents(product_type)) AS k, min(product_type) AS label FROM product GROUP BY k),
costs AS (SELECT product_id, sum(p.x.quantity * c.price) AS cost FROM (SELECT product_id, unnest(parts) AS x FROM product) AS p
          JOIN component AS c ON c.part_id = p.x.part_id GROUP BY product_id)
SELECT l.sale_id, l.product_id, h.sale_date, h.customer_id, h.employee_id, h.site_id, b.department_id, t.label AS product_type, l.quantity,
       l.quantity * l.unit_price AS revenue, CASE WHEN p.product_id IS NOT NULL THEN l.quantity * coalesce(c.cost, 0) END AS cost
FROM (SELECT DISTINCT * FROM sale_product) AS l LEFT JOIN sales_history AS h USING (sale_id) LEFT JOIN booked AS b USING (sale_id)
LEFT JOIN product AS p USING (product_id) LEFT JOIN types AS t ON t.k = lower(strip_accents(p.product_type)) LEFT JOIN costs AS c USING (product_id)
