-- Sellers who sold a product listed above 200 of every premium type (null type never matched).
WITH prem AS (SELECT product_id, strip_accents(lower(product_type)) AS k FROM product WHERE list_price > 200),
req AS (SELECT count(*) AS n FROM (SELECT DISTINCT k FROM prem)),
sold AS (
  SELECT sh.employee_id, count(DISTINCT prem.k) AS n
  FROM sale_product sp JOIN sales_history sh ON sh.sale_id = sp.sale_id JOIN prem ON prem.product_id = sp.product_id
  WHERE sh.employee_id IS NOT NULL GROUP BY sh.employee_id
)
SELECT e.employee_id, p.name AS salesman_name
FROM employee e JOIN person p ON p.person_id = e.person_id LEFT JOIN sold s ON s.employee_id = e.employee_id
WHERE e.employee_id IN (SELECT employee_id FROM sales_history WHERE employee_id IS NOT NULL)
  AND coalesce(s.n, 0) = (SELECT n FROM req)
