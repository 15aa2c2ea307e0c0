-- Stored rows per table, repeats included.
SELECT 'department' AS table_name, count(*) AS row_count FROM department
UNION ALL SELECT 'marketing_site', count(*) FROM marketing_site
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'component', count(*) FROM component
UNION ALL SELECT 'person', count(*) FROM person
UNION ALL SELECT 'employee', count(*) FROM employee
UNION ALL SELECT 'employee_salary', count(*) FROM employee_salary
UNION ALL SELECT 'job_position', count(*) FROM job_position
UNION ALL SELECT 'job_application', count(*) FROM job_application
UNION ALL SELECT 'interview', count(*) FROM interview
UNION ALL SELECT 'sales_history', count(*) FROM sales_history
UNION ALL SELECT 'sale_product', count(*) FROM sale_product
