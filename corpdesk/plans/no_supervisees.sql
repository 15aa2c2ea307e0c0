-- Employees with an existing person who supervise nobody.
SELECT e.employee_id, p.name AS employee_name
FROM employee e JOIN person p ON p.person_id = e.person_id
WHERE e.employee_id NOT IN (SELECT supervised_by FROM employee WHERE supervised_by IS NOT NULL)
