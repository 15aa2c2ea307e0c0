-- Payments, paid employees and total pay per calendar month.
SELECT CAST(date_trunc('month', pay_date) AS DATE) AS month, count(*) AS payments,
       count(DISTINCT employee_id) AS employees, CAST(sum(amount) AS DECIMAL(38, 2)) AS total
FROM (SELECT DISTINCT * FROM employee_salary) WHERE pay_date IS NOT NULL
GROUP BY date_trunc('month', pay_date)
