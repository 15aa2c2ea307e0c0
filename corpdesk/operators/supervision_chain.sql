-- Each employee's chain walked step by step: the top where it stops, or nulls when it repeats.
WITH RECURSIVE e AS (SELECT DISTINCT employee_id, supervised_by FROM employee),
walk(start, cur, depth, seen, repeated) AS (
  SELECT employee_id, employee_id, 0, [employee_id], false FROM e
  UNION ALL
  SELECT w.start, e.supervised_by, w.depth + 1, list_append(w.seen, e.supervised_by), list_contains(w.seen, e.supervised_by)
  FROM walk w JOIN e ON e.employee_id = w.cur
  WHERE NOT w.repeated AND e.supervised_by IN (SELECT employee_id FROM e)
),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth, bool_or(repeated) AS cyc FROM walk GROUP BY start)
SELECT start AS employee_id, CASE WHEN cyc THEN NULL ELSE cur END AS top_id,
       CAST(CASE WHEN cyc THEN NULL ELSE depth END AS INTEGER) AS depth
FROM last
