-- Cumulative pay per employee in (pay_date, transaction_number) order.
SELECT transaction_number, employee_id, pay_date, amount,
       CAST(sum(amount) OVER (PARTITION BY employee_id ORDER BY pay_date, transaction_number
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS running_total
FROM (SELECT DISTINCT * FROM employee_salary) WHERE employee_id IS NOT NULL AND pay_date IS NOT NULL
