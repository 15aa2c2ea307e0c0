-- Rows of each stored table once exact repeats are removed.
SELECT 'department' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM department)
UNION ALL SELECT 'marketing_site' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM marketing_site)
UNION ALL SELECT 'product' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM product)
UNION ALL SELECT 'component' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM component)
UNION ALL SELECT 'person' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM person)
UNION ALL SELECT 'employee' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM employee)
UNION ALL SELECT 'employee_salary' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM employee_salary)
UNION ALL SELECT 'job_position' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM job_position)
UNION ALL SELECT 'job_application' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM job_application)
UNION ALL SELECT 'interview' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM interview)
UNION ALL SELECT 'sales_history' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM sales_history)
UNION ALL SELECT 'sale_product' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM sale_product)
