-- The type group with most units sold; ties to the smallest label, null label last.
WITH lines AS (SELECT DISTINCT sale_id, product_id, quantity, unit_price FROM sale_product),
v3 AS (SELECT min(p.product_type) AS product_type, sum(l.quantity) AS total_items_sold
       FROM lines l JOIN product p ON p.product_id = l.product_id GROUP BY strip_accents(lower(p.product_type)))
SELECT product_type FROM v3 ORDER BY total_items_sold DESC NULLS LAST, product_type ASC NULLS LAST LIMIT 1
