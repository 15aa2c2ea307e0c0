-- Non-null references without a parent row, one row per distinct (table, column, row key, value).
WITH ip AS (SELECT DISTINCT interview_id, employee_id FROM (SELECT interview_id, unnest(panel) AS employee_id FROM interview)
            WHERE employee_id IS NOT NULL),
ed AS (SELECT DISTINCT employee_id, department_id FROM (SELECT employee_id, x.department_id AS department_id
       FROM (SELECT employee_id, unnest(departments) AS x FROM employee)) WHERE department_id IS NOT NULL),
pp AS (SELECT DISTINCT product_id, part_id FROM (SELECT product_id, x.part_id AS part_id
       FROM (SELECT product_id, unnest(parts) AS x FROM product)) WHERE part_id IS NOT NULL),
v AS (
  SELECT 'employee' AS table_name, 'employee.person_id' AS column_name, CAST(employee_id AS VARCHAR) AS row_key, CAST(person_id AS VARCHAR) AS value
  FROM employee WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL)
  UNION ALL SELECT 'job_application', 'job_application.person_id', CAST(application_id AS VARCHAR), CAST(person_id AS VARCHAR)
  FROM job_application WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL)
  UNION ALL SELECT 'employee', 'employee.supervised_by', CAST(employee_id AS VARCHAR), CAST(supervised_by AS VARCHAR)
  FROM employee WHERE supervised_by IS NOT NULL AND supervised_by NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'employee_salary', 'employee_salary.employee_id', CAST(transaction_number AS VARCHAR), CAST(employee_id AS VARCHAR)
  FROM employee_salary WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'sales_history', 'sales_history.employee_id', CAST(sale_id AS VARCHAR), CAST(employee_id AS VARCHAR)
  FROM sales_history WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'interview_panel', 'interview_panel.employee_id', CAST(interview_id AS VARCHAR) || ',' || CAST(employee_id AS VARCHAR), CAST(employee_id AS VARCHAR)
  FROM ip WHERE employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'employee_department', 'employee_department.department_id', CAST(employee_id AS VARCHAR) || ',' || CAST(department_id AS VARCHAR), CAST(department_id AS VARCHAR)
  FROM ed WHERE department_id NOT IN (SELECT department_id FROM department WHERE department_id IS NOT NULL)
  UNION ALL SELECT 'job_position', 'job_position.department_id', CAST(job_id AS VARCHAR), CAST(department_id AS VARCHAR)
  FROM job_position WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM department WHERE department_id IS NOT NULL)
  UNION ALL SELECT 'job_application', 'job_application.job_id', CAST(application_id AS VARCHAR), CAST(job_id AS VARCHAR)
  FROM job_application WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM job_position WHERE job_id IS NOT NULL)
  UNION ALL SELECT 'interview', 'interview.application_id', CAST(interview_id AS VARCHAR), CAST(application_id AS VARCHAR)
  FROM interview WHERE application_id IS NOT NULL AND application_id NOT IN (SELECT application_id FROM job_application WHERE application_id IS NOT NULL)
  UNION ALL SELECT 'sales_history', 'sales_history.site_id', CAST(sale_id AS VARCHAR), CAST(site_id AS VARCHAR)
  FROM sales_history WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM marketing_site WHERE site_id IS NOT NULL)
  UNION ALL SELECT 'sale_product', 'sale_product.sale_id', CAST(sale_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR), CAST(sale_id AS VARCHAR)
  FROM sale_product WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT sale_id FROM sales_history WHERE sale_id IS NOT NULL)
  UNION ALL SELECT 'sale_product', 'sale_product.product_id', CAST(sale_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR), CAST(product_id AS VARCHAR)
  FROM sale_product WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'product_part', 'product_part.part_id', CAST(product_id AS VARCHAR) || ',' || CAST(part_id AS VARCHAR), CAST(part_id AS VARCHAR)
  FROM pp WHERE part_id NOT IN (SELECT part_id FROM component WHERE part_id IS NOT NULL)
)
SELECT DISTINCT table_name, 'foreign_key' AS rule, column_name, row_key, value FROM v
