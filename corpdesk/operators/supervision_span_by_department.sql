-- Reports of each manager per current department, by walking every employee's chain.
WITH RECURSIVE e AS (SELECT DISTINCT employee_id, supervised_by FROM employee),
walk(start, cur, seen, repeated) AS (
  SELECT employee_id, employee_id, [employee_id], false FROM e
  UNION ALL
  SELECT w.start, e.supervised_by, list_append(w.seen, e.supervised_by), list_contains(w.seen, e.supervised_by)
  FROM walk w JOIN e ON e.employee_id = w.cur
  WHERE NOT w.repeated AND e.supervised_by IN (SELECT employee_id FROM e)
),
reports AS (SELECT DISTINCT cur AS manager_id, start AS employee_id FROM walk WHERE cur <> start),
el AS (SELECT employee_id, x.department_id AS department_id, x.start_date AS s, x.end_date AS f
       FROM (SELECT employee_id, unnest(departments) AS x FROM employee) WHERE x.department_id IS NOT NULL),
now AS (SELECT employee_id, department_id FROM el GROUP BY employee_id, department_id
        HAVING min(s) <= DATE '2025-12-31' AND (bool_or(f IS NULL) OR max(f) >= DATE '2025-12-31'))
SELECT r.manager_id, now.department_id, count(*) FILTER (WHERE e.supervised_by = r.manager_id) AS direct_reports, count(*) AS all_reports
FROM reports AS r JOIN e ON e.employee_id = r.employee_id LEFT JOIN now ON now.employee_id = r.employee_id
GROUP BY r.manager_id, now.department_id
