-- Sales and revenue per site and calendar month.
SELECT site_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS sales,
       CAST(sum(total_amount) AS DECIMAL(38, 2)) AS revenue
FROM sales_history WHERE site_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY site_id, date_trunc('month', sale_date)
