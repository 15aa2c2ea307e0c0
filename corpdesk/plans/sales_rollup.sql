-- Units and revenue by type group and year, with per-type subtotals and a grand total.
WITH lines AS (SELECT DISTINCT sale_id, product_id, quantity, unit_price FROM sale_product),
t AS (SELECT strip_accents(lower(p.product_type)) AS k, p.product_type, year(sh.sale_date) AS sale_year,
             l.quantity, l.quantity * l.unit_price AS rev
      FROM lines l JOIN sales_history sh ON sh.sale_id = l.sale_id JOIN product p ON p.product_id = l.product_id),
lab AS (SELECT k, min(product_type) AS label FROM t GROUP BY k),
tl AS (SELECT lab.label, t.* FROM t JOIN lab ON lab.k IS NOT DISTINCT FROM t.k)
SELECT 0 AS level, label AS product_type, CAST(sale_year AS INTEGER) AS sale_year,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(rev) AS DECIMAL(38, 2)) AS revenue
FROM tl GROUP BY label, sale_year
UNION ALL
SELECT 1, label, NULL, CAST(sum(quantity) AS BIGINT), CAST(sum(rev) AS DECIMAL(38, 2)) FROM tl GROUP BY label
UNION ALL
SELECT 2, NULL, NULL, CAST(sum(quantity) AS BIGINT), CAST(sum(rev) AS DECIMAL(38, 2)) FROM tl
