-- Direct reports, and distinct other employees whose chain passes through each employee.
WITH RECURSIVE e AS (SELECT DISTINCT employee_id, supervised_by FROM employee),
walk(start, cur, seen, repeated) AS (
  SELECT employee_id, employee_id, [employee_id], false FROM e
  UNION ALL
  SELECT w.start, e.supervised_by, list_append(w.seen, e.supervised_by), list_contains(w.seen, e.supervised_by)
  FROM walk w JOIN e ON e.employee_id = w.cur
  WHERE NOT w.repeated AND e.supervised_by IN (SELECT employee_id FROM e)
),
reach AS (SELECT cur AS employee_id, count(DISTINCT start) AS n FROM walk WHERE cur <> start GROUP BY cur),
direct AS (SELECT supervised_by AS employee_id, count(*) AS n FROM e
           WHERE supervised_by IS NOT NULL AND supervised_by <> employee_id GROUP BY supervised_by)
SELECT e.employee_id, coalesce(direct.n, 0) AS direct_reports, coalesce(reach.n, 0) AS all_reports
FROM e LEFT JOIN direct ON direct.employee_id = e.employee_id LEFT JOIN reach ON reach.employee_id = e.employee_id
