-- Employees who applied for job 12345, once per department held, or once with null.
WITH emp AS (
  SELECT e.employee_id, p.name AS applicant_name, e.departments
  FROM employee e JOIN person p ON p.person_id = e.person_id
  WHERE p.person_id IN (SELECT person_id FROM job_application WHERE job_id = 12345)
),
el AS (SELECT employee_id, applicant_name, x.department_id AS department_id
       FROM (SELECT employee_id, applicant_name, unnest(departments) AS x FROM emp))
SELECT DISTINCT applicant_name, employee_id, department_id AS current_department_id FROM el WHERE department_id IS NOT NULL
UNION ALL
SELECT applicant_name, employee_id, CAST(NULL AS BIGINT) FROM emp
WHERE employee_id NOT IN (SELECT employee_id FROM el WHERE department_id IS NOT NULL)
