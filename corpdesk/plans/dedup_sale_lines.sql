-- Sale lines without exact repeats.
SELECT DISTINCT sale_id, product_id, quantity, unit_price FROM sale_product
