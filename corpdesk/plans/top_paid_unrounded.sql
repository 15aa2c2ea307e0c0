-- Employee with the highest mean payment kept to six places; ties to the smallest id.
WITH pay AS (SELECT DISTINCT transaction_number, employee_id, amount FROM employee_salary),
c AS (SELECT employee_id, sum(CAST(amount * 100 AS HUGEINT)) AS cents, count(amount) AS n
      FROM pay WHERE employee_id IS NOT NULL GROUP BY employee_id),
m AS (SELECT employee_id,
             CAST(CASE WHEN n = 0 THEN NULL WHEN cents >= 0 THEN (2 * cents * 10000 + n) // (2 * n)
                       ELSE -((-2 * cents * 10000 + n) // (2 * n)) END / 1000000.0 AS DECIMAL(14, 6)) AS avg_salary
      FROM c WHERE employee_id IN (SELECT employee_id FROM employee))
SELECT m.employee_id, p.name, m.avg_salary
FROM m JOIN employee e ON e.employee_id = m.employee_id JOIN person p ON p.person_id = e.person_id
ORDER BY m.avg_salary DESC NULLS LAST, m.employee_id LIMIT 1
