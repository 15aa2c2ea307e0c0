-- Products on at least 1% of the distinct sale lines, with their exact line counts.
WITH c AS (SELECT product_id, count(*) AS lines FROM (SELECT DISTINCT * FROM sale_product) GROUP BY product_id)
SELECT product_id, lines FROM c WHERE lines >= 0.01 * (SELECT sum(lines) FROM c)
