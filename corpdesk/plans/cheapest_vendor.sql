-- Lowest-numbered vendor of the cheapest 'Cup' part lighter than 4.
WITH cand AS (SELECT * FROM component
              WHERE strip_accents(lower(part_type)) = 'cup' AND weight < 4 AND price IS NOT NULL),
v AS (SELECT price, x.vendor_id AS vendor_id FROM (SELECT price, unnest(vendors) AS x FROM cand
                                                 WHERE price = (SELECT min(price) FROM cand))),
vr AS (SELECT x.vendor_id AS vendor_id, max(x.vendor_name) AS vendor_name
       FROM (SELECT unnest(vendors) AS x FROM component) WHERE x.vendor_id IS NOT NULL GROUP BY x.vendor_id),
best AS (SELECT price, min(vendor_id) AS vendor_id FROM v WHERE vendor_id IS NOT NULL GROUP BY price)
SELECT best.vendor_id, vr.vendor_name, best.price FROM best JOIN vr ON vr.vendor_id = best.vendor_id
