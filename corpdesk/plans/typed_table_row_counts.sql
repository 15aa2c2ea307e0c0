-- Rows of each table of the typed database: distinct scalar rows of the twelve tables and the six child tables.
SELECT 'department' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT department_id, name FROM department)
UNION ALL SELECT 'marketing_site' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT site_id, name, location FROM marketing_site)
UNION ALL SELECT 'product' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT product_id, product_type, size, weight, style, list_price FROM product)
UNION ALL SELECT 'component' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT part_id, part_type, price, weight FROM component)
UNION ALL SELECT 'person' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT person_id, name, firstname, lastname, age, gender, address1, address2, city, state, zipcode, email FROM person)
UNION ALL SELECT 'employee' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT employee_id, person_id, start_date, end_date, supervised_by FROM employee)
UNION ALL SELECT 'employee_salary' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT transaction_number, employee_id, pay_date, amount FROM employee_salary)
UNION ALL SELECT 'job_position' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT job_id, description, posted_date, department_id FROM job_position)
UNION ALL SELECT 'job_application' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT application_id, job_id, person_id, description FROM job_application)
UNION ALL SELECT 'interview' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT interview_id, application_id, grade, date_time FROM interview)
UNION ALL SELECT 'sales_history' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT sale_id, customer_id, employee_id, sale_date, total_amount, site_id FROM sales_history)
UNION ALL SELECT 'sale_product' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT sale_id, product_id, quantity, unit_price FROM sale_product)
UNION ALL SELECT 'phone', count(*) FROM (SELECT DISTINCT person_id, trim(x) AS n FROM (SELECT person_id, unnest(phone_numbers) AS x FROM person) WHERE trim(x) <> '')
UNION ALL SELECT 'employee_department', count(*) FROM (SELECT DISTINCT employee_id, x.department_id FROM (SELECT employee_id, unnest(departments) AS x FROM employee) WHERE x.department_id IS NOT NULL)
UNION ALL SELECT 'interview_panel', count(*) FROM (SELECT DISTINCT interview_id, e FROM (SELECT interview_id, unnest(panel) AS e FROM interview) WHERE e IS NOT NULL)
UNION ALL SELECT 'product_part', count(*) FROM (SELECT DISTINCT product_id, x.part_id FROM (SELECT product_id, unnest(parts) AS x FROM product) WHERE x.part_id IS NOT NULL)
UNION ALL SELECT 'vendor', count(*) FROM (SELECT DISTINCT x.vendor_id FROM (SELECT unnest(vendors) AS x FROM component) WHERE x.vendor_id IS NOT NULL)
UNION ALL SELECT 'vendor_part', count(*) FROM (SELECT DISTINCT x.vendor_id, part_id FROM (SELECT part_id, unnest(vendors) AS x FROM component) WHERE x.vendor_id IS NOT NULL)
