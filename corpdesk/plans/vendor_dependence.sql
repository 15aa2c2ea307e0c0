-- Parts with one vendor only, the products that hold them, and those products' revenue, per vendor.
WITH v AS (SELECT DISTINCT part_id, x.vendor_id AS vendor_id, x.vendor_name AS vendor_name
           FROM (SELECT part_id, unnest(vendors) AS x FROM component) WHERE x.vendor_id IS NOT NULL),
one AS (SELECT part_id, min(vendor_id) AS vendor_id FROM v GROUP BY part_id HAVING count(DISTINCT vendor_id) = 1),
needs AS (SELECT DISTINCT one.vendor_id, p.product_id FROM (SELECT product_id, unnest(parts) AS x FROM product) AS p JOIN one ON one.part_id = p.x.part_id),
r AS (SELECT product_id, sum(quantity * unit_price) AS revenue FROM (SELECT DISTINCT * FROM sale_product) GROUP BY product_id)
SELECT names.vendor_id, names.vendor_name, (SELECT count(*) FROM one WHERE one.vendor_id = names.vendor_id) AS parts,
       (SELECT count(*) FROM needs WHERE needs.vendor_id = names.vendor_id) AS products,
       coalesce((SELECT sum(revenue) FROM needs JOIN r USING (product_id) WHERE needs.vendor_id = names.vendor_id), 0) AS revenue
FROM (SELECT vendor_id, max(vendor_name) AS vendor_name FROM v GROUP BY vendor_id) AS names
