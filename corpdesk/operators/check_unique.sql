-- Key values occurring more than once in every table and child table.
WITH phone AS (SELECT person_id, trim(x) AS phone_number FROM (SELECT person_id, unnest(phone_numbers) AS x
               FROM (SELECT DISTINCT person_id, phone_numbers FROM person))),
ed AS (SELECT employee_id, x.department_id AS department_id FROM (SELECT employee_id, unnest(departments) AS x
       FROM (SELECT DISTINCT employee_id, departments FROM employee))),
ip AS (SELECT interview_id, unnest(panel) AS employee_id FROM (SELECT DISTINCT interview_id, panel FROM interview)),
pp AS (SELECT product_id, x.part_id AS part_id FROM (SELECT product_id, unnest(parts) AS x
       FROM (SELECT DISTINCT product_id, parts FROM product))),
vp AS (SELECT x.vendor_id AS vendor_id, part_id FROM (SELECT part_id, unnest(vendors) AS x
       FROM (SELECT DISTINCT part_id, vendors FROM component)))
SELECT 'department' AS table_name, 'unique' AS rule, 'department_id' AS column_name, CAST(department_id AS VARCHAR) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM department GROUP BY department_id HAVING count(*) > 1
UNION ALL SELECT 'marketing_site', 'unique', 'site_id', CAST(site_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM marketing_site GROUP BY site_id HAVING count(*) > 1
UNION ALL SELECT 'product', 'unique', 'product_id', CAST(product_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM product GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'component', 'unique', 'part_id', CAST(part_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM component GROUP BY part_id HAVING count(*) > 1
UNION ALL SELECT 'person', 'unique', 'person_id', CAST(person_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM person GROUP BY person_id HAVING count(*) > 1
UNION ALL SELECT 'employee', 'unique', 'employee_id', CAST(employee_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM employee GROUP BY employee_id HAVING count(*) > 1
UNION ALL SELECT 'employee_salary', 'unique', 'transaction_number', CAST(transaction_number AS VARCHAR), CAST(count(*) AS VARCHAR) FROM employee_salary GROUP BY transaction_number HAVING count(*) > 1
UNION ALL SELECT 'job_position', 'unique', 'job_id', CAST(job_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM job_position GROUP BY job_id HAVING count(*) > 1
UNION ALL SELECT 'job_application', 'unique', 'application_id', CAST(application_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM job_application GROUP BY application_id HAVING count(*) > 1
UNION ALL SELECT 'interview', 'unique', 'interview_id', CAST(interview_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM interview GROUP BY interview_id HAVING count(*) > 1
UNION ALL SELECT 'sales_history', 'unique', 'sale_id', CAST(sale_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM sales_history GROUP BY sale_id HAVING count(*) > 1
UNION ALL SELECT 'sale_product', 'unique', 'sale_id,product_id', CAST(sale_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM sale_product WHERE sale_id IS NOT NULL AND product_id IS NOT NULL GROUP BY sale_id, product_id HAVING count(*) > 1
UNION ALL SELECT 'phone', 'unique', 'person_id,phone_number', CAST(person_id AS VARCHAR) || ',' || phone_number, CAST(count(*) AS VARCHAR) FROM phone WHERE phone_number IS NOT NULL AND phone_number <> '' GROUP BY person_id, phone_number HAVING count(*) > 1
UNION ALL SELECT 'employee_department', 'unique', 'employee_id,department_id', CAST(employee_id AS VARCHAR) || ',' || CAST(department_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM ed WHERE department_id IS NOT NULL GROUP BY employee_id, department_id HAVING count(*) > 1
UNION ALL SELECT 'interview_panel', 'unique', 'interview_id,employee_id', CAST(interview_id AS VARCHAR) || ',' || CAST(employee_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM ip WHERE employee_id IS NOT NULL GROUP BY interview_id, employee_id HAVING count(*) > 1
UNION ALL SELECT 'product_part', 'unique', 'product_id,part_id', CAST(product_id AS VARCHAR) || ',' || CAST(part_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM pp WHERE part_id IS NOT NULL GROUP BY product_id, part_id HAVING count(*) > 1
UNION ALL SELECT 'vendor_part', 'unique', 'vendor_id,part_id', CAST(vendor_id AS VARCHAR) || ',' || CAST(part_id AS VARCHAR), CAST(count(*) AS VARCHAR) FROM vp WHERE vendor_id IS NOT NULL GROUP BY vendor_id, part_id HAVING count(*) > 1
