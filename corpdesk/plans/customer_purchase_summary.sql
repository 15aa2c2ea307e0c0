-- Purchases, first and last date and spend per customer.
SELECT customer_id, count(*) AS sales, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       CAST(sum(total_amount) AS DECIMAL(38, 2)) AS total
FROM sales_history WHERE customer_id IS NOT NULL GROUP BY customer_id
