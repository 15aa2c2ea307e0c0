-- Employees who sold any product listed above 200, or everyone when there is none.
WITH prem AS (SELECT product_id FROM product WHERE list_price > 200),
sellers AS (SELECT DISTINCT sh.employee_id FROM sales_history sh JOIN sale_product sp ON sp.sale_id = sh.sale_id
            WHERE sp.product_id IN (SELECT product_id FROM prem) AND sh.employee_id IS NOT NULL)
SELECT e.employee_id, p.name FROM employee e JOIN person p ON p.person_id = e.person_id
WHERE e.employee_id IN (SELECT employee_id FROM sellers) OR NOT EXISTS (SELECT 1 FROM prem)
