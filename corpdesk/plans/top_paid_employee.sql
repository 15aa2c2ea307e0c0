-- Employee with the highest mean payment rounded to cents; ties to the smallest id.
WITH pay AS (SELECT DISTINCT transaction_number, employee_id, amount FROM employee_salary),
c AS (SELECT employee_id, sum(CAST(amount * 100 AS HUGEINT)) AS cents, count(amount) AS n
      FROM pay WHERE employee_id IS NOT NULL GROUP BY employee_id),
v1 AS (SELECT employee_id,
              CAST(CASE WHEN n = 0 THEN NULL WHEN cents >= 0 THEN (2 * cents + n) // (2 * n)
                        ELSE -((-2 * cents + n) // (2 * n)) END / 100.0 AS DECIMAL(14, 2)) AS avg_monthly_salary
       FROM c WHERE employee_id IN (SELECT employee_id FROM employee))
SELECT v1.employee_id, p.name AS employee_name, v1.avg_monthly_salary
FROM v1 JOIN employee e ON e.employee_id = v1.employee_id JOIN person p ON p.person_id = e.person_id
ORDER BY v1.avg_monthly_salary DESC NULLS LAST, v1.employee_id LIMIT 1
