-- Each payment and sale with the assignment that holds on its day, the latest start first, then the smallest department.
WITH el AS (SELECT employee_id, x.department_id AS department_id, x.start_date AS s, x.end_date AS e
            FROM (SELECT employee_id, unnest(departments) AS x FROM employee) WHERE x.department_id IS NOT NULL),
a AS (SELECT employee_id, department_id, min(s) AS s, CASE WHEN bool_or(e IS NULL) THEN NULL ELSE max(e) END AS e
      FROM el GROUP BY employee_id, department_id),
facts AS (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT employee_id, pay_date AS day, 1 AS payments, amount AS pay, 0 AS sales, NULL AS revenue
    FROM (SELECT DISTINCT * FROM employee_salary)
    UNION ALL SELECT employee_id, sale_date, 0, NULL, 1, total_amount FROM sales_history)),
booked AS (SELECT f.n, arg_min(a.department_id, (-(a.s - DATE '1970-01-01'), a.department_id)) AS department_id
           FROM facts AS f JOIN a ON a.employee_id = f.employee_id AND a.s <= f.day AND (a.e IS NULL OR a.e >= f.day) GROUP BY f.n)
SELECT b.department_id, date_trunc('month', f.day)::DATE AS month, sum(payments) AS payments, sum(pay) AS pay,
       sum(sales) AS sales, sum(revenue) AS revenue
FROM facts AS f LEFT JOIN booked AS b ON b.n = f.n GROUP BY ALL
