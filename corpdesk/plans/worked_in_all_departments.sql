-- Employees whose count of distinct department ids equals the number of department rows.
WITH ed AS (SELECT employee_id, x.department_id AS department_id FROM (SELECT employee_id, unnest(departments) AS x FROM employee)),
cnt AS (SELECT employee_id, count(DISTINCT department_id) AS n FROM ed GROUP BY employee_id)
SELECT e.employee_id, p.name AS employee_name
FROM employee e JOIN person p ON p.person_id = e.person_id LEFT JOIN cnt ON cnt.employee_id = e.employee_id
WHERE coalesce(cnt.n, 0) = (SELECT count(*) FROM department)
