-- Customers of each first-purchase month that buy in each later month.
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', sale_date)::DATE AS month FROM sales_history
           WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS n FROM f GROUP BY cohort)
SELECT f.cohort AS cohort_month, date_diff('month', f.cohort, m.month)::INTEGER AS months_later, s.n AS cohort_size,
       count(*) AS customers, count(*) / s.n AS retention
FROM m JOIN f USING (customer_id) JOIN s ON s.cohort = f.cohort GROUP BY f.cohort, m.month, s.n
