-- Distinct salary rows except those with an amount above 50000.00.
SELECT * FROM (SELECT DISTINCT * FROM employee_salary) WHERE NOT coalesce(amount > 50000.00, false)
