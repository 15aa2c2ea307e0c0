-- Employees holding an assignment to every department row.
WITH ed AS (SELECT DISTINCT employee_id, x.department_id AS department_id
            FROM (SELECT employee_id, unnest(departments) AS x FROM employee)),
held AS (SELECT employee_id, count(*) AS n FROM ed WHERE department_id IN (SELECT department_id FROM department) GROUP BY employee_id)
SELECT e.employee_id, p.name
FROM employee e JOIN person p ON p.person_id = e.person_id LEFT JOIN held h ON h.employee_id = e.employee_id
WHERE coalesce(h.n, 0) = (SELECT count(DISTINCT department_id) FROM department)
