-- Sales whose total is null or differs from the sum of their distinct lines.
WITH lt AS (SELECT sale_id, sum(quantity * unit_price) AS s FROM (SELECT DISTINCT * FROM sale_product) GROUP BY sale_id),
j AS (SELECT sh.sale_id, sh.total_amount, CAST(coalesce(lt.s, 0) AS DECIMAL(38, 2)) AS line_total
      FROM sales_history sh LEFT JOIN lt ON lt.sale_id = sh.sale_id)
SELECT sale_id, total_amount, line_total, CAST(total_amount - line_total AS DECIMAL(38, 2)) AS difference
FROM j WHERE total_amount IS NULL OR total_amount <> line_total
