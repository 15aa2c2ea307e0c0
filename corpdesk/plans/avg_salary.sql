-- Mean payment per existing employee, rounded half up to cents from exact integer cents.
WITH pay AS (SELECT DISTINCT transaction_number, employee_id, amount FROM employee_salary),
c AS (
  SELECT employee_id, sum(CAST(amount * 100 AS HUGEINT)) AS cents, count(amount) AS n
  FROM pay WHERE employee_id IS NOT NULL GROUP BY employee_id
)
SELECT employee_id,
       CAST(CASE WHEN n = 0 THEN NULL
                 WHEN cents >= 0 THEN (2 * cents + n) // (2 * n)
                 ELSE -((-2 * cents + n) // (2 * n)) END / 100.0 AS DECIMAL(14, 2)) AS avg_monthly_salary
FROM c WHERE employee_id IN (SELECT employee_id FROM employee)
