-- Missing key values, child list elements included (a blank phone number counts as missing).
WITH phone AS (SELECT person_id, x AS raw FROM (SELECT person_id, unnest(phone_numbers) AS x
               FROM (SELECT DISTINCT person_id, phone_numbers FROM person))),
ed AS (SELECT employee_id, x.department_id AS department_id FROM (SELECT employee_id, unnest(departments) AS x
       FROM (SELECT DISTINCT employee_id, departments FROM employee))),
ip AS (SELECT interview_id, unnest(panel) AS employee_id FROM (SELECT DISTINCT interview_id, panel FROM interview)),
pp AS (SELECT product_id, x.part_id AS part_id FROM (SELECT product_id, unnest(parts) AS x
       FROM (SELECT DISTINCT product_id, parts FROM product))),
vp AS (SELECT x.vendor_id AS vendor_id, part_id FROM (SELECT part_id, unnest(vendors) AS x
       FROM (SELECT DISTINCT part_id, vendors FROM component)))
SELECT 'department' AS table_name, 'not_null' AS rule, 'department.department_id' AS column_name, coalesce(CAST(department_id AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM department WHERE department_id IS NULL
UNION ALL SELECT 'marketing_site' AS table_name, 'not_null' AS rule, 'marketing_site.site_id' AS column_name, coalesce(CAST(site_id AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM marketing_site WHERE site_id IS NULL
UNION ALL SELECT 'product' AS table_name, 'not_null' AS rule, 'product.product_id' AS column_name, coalesce(CAST(product_id AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM product WHERE product_id IS NULL
UNION ALL SELECT 'component' AS table_name, 'not_null' AS rule, 'component.part_id' AS column_name, coalesce(CAST(part_id AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM component WHERE part_id IS NULL
UNION ALL SELECT 'person' AS table_name, 'not_null' AS rule, 'person.person_id' AS column_name, coalesce(CAST(person_id AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM person WHERE person_id IS NULL
UNION ALL SELECT 'employee' AS table_name, 'not_null' AS rule, 'employee.employee_id' AS column_name, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM employee WHERE employee_id IS NULL
UNION ALL SELECT 'employee_salary' AS table_name, 'not_null' AS rule, 'employee_salary.transaction_number' AS column_name, coalesce(CAST(transaction_number AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM employee_salary WHERE transaction_number IS NULL
UNION ALL SELECT 'job_position' AS table_name, 'not_null' AS rule, 'job_position.job_id' AS column_name, coalesce(CAST(job_id AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM job_position WHERE job_id IS NULL
UNION ALL SELECT 'job_application' AS table_name, 'not_null' AS rule, 'job_application.application_id' AS column_name, coalesce(CAST(application_id AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM job_application WHERE application_id IS NULL
UNION ALL SELECT 'interview' AS table_name, 'not_null' AS rule, 'interview.interview_id' AS column_name, coalesce(CAST(interview_id AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM interview WHERE interview_id IS NULL
UNION ALL SELECT 'sales_history' AS table_name, 'not_null' AS rule, 'sales_history.sale_id' AS column_name, coalesce(CAST(sale_id AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM sales_history WHERE sale_id IS NULL
UNION ALL SELECT 'sale_product' AS table_name, 'not_null' AS rule, 'sale_product.sale_id' AS column_name, coalesce(CAST(sale_id AS VARCHAR), '') || ',' || coalesce(CAST(product_id AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM sale_product WHERE sale_id IS NULL
UNION ALL SELECT 'sale_product' AS table_name, 'not_null' AS rule, 'sale_product.product_id' AS column_name, coalesce(CAST(sale_id AS VARCHAR), '') || ',' || coalesce(CAST(product_id AS VARCHAR), '') AS row_key, CAST(NULL AS VARCHAR) AS value FROM sale_product WHERE product_id IS NULL
UNION ALL SELECT 'phone', 'not_null', 'phone.phone_number', CAST(person_id AS VARCHAR), NULL FROM phone WHERE raw IS NULL OR trim(raw) = ''
UNION ALL SELECT 'employee_department', 'not_null', 'employee_department.department_id', CAST(employee_id AS VARCHAR), NULL FROM ed WHERE department_id IS NULL
UNION ALL SELECT 'interview_panel', 'not_null', 'interview_panel.employee_id', CAST(interview_id AS VARCHAR), NULL FROM ip WHERE employee_id IS NULL
UNION ALL SELECT 'product_part', 'not_null', 'product_part.part_id', CAST(product_id AS VARCHAR), NULL FROM pp WHERE part_id IS NULL
UNION ALL SELECT 'vendor_part', 'not_null', 'vendor_part.vendor_id', CAST(part_id AS VARCHAR), NULL FROM vp WHERE vendor_id IS NULL
