-- Units sold per product type group, labelled by the smallest spelling.
WITH lines AS (SELECT DISTINCT sale_id, product_id, quantity, unit_price FROM sale_product)
SELECT min(p.product_type) AS product_type, CAST(sum(l.quantity) AS BIGINT) AS total_items_sold
FROM lines l JOIN product p ON p.product_id = l.product_id
GROUP BY strip_accents(lower(p.product_type))
