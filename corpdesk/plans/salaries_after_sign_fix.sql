-- Distinct salary rows with negative 2011 amounts negated.
SELECT transaction_number, employee_id, pay_date,
       CASE WHEN year(pay_date) = 2011 AND amount < 0 THEN -amount ELSE amount END AS amount
FROM (SELECT DISTINCT * FROM employee_salary)
