-- Employees who applied for job 12345, once per non-null department held.
WITH emp AS (
  SELECT e.employee_id, p.name, e.departments FROM employee e JOIN person p ON p.person_id = e.person_id
  WHERE p.person_id IN (SELECT person_id FROM job_application WHERE job_id = 12345)
)
SELECT DISTINCT name, employee_id, department_id FROM (
  SELECT name, employee_id, x.department_id AS department_id FROM (SELECT name, employee_id, unnest(departments) AS x FROM emp))
WHERE department_id IS NOT NULL
