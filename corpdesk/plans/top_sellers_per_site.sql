-- Top three employees by revenue per site, ties sharing a rank.
WITH pairs AS (SELECT site_id, employee_id, sum(total_amount) AS revenue FROM sales_history
               WHERE site_id IS NOT NULL AND employee_id IS NOT NULL GROUP BY site_id, employee_id
               HAVING sum(total_amount) IS NOT NULL)
SELECT site_id, employee_id, CAST(revenue AS DECIMAL(38, 2)) AS revenue, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY site_id ORDER BY revenue DESC) AS rnk FROM pairs)
WHERE rnk <= 3
