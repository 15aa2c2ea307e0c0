-- Per part type group: the lowest vendor-supplied price and the smallest vendor id at it.
WITH keyed AS (SELECT part_id, part_type, strip_accents(lower(part_type)) AS k, price, vendors FROM component
               WHERE part_type IS NOT NULL),
lab AS (SELECT k, min(part_type) AS label FROM keyed GROUP BY k),
offers AS (SELECT k, price, x.vendor_id AS vendor_id FROM (SELECT k, price, unnest(vendors) AS x FROM keyed
                                                          WHERE price IS NOT NULL)
           WHERE x.vendor_id IS NOT NULL),
m AS (SELECT k, min(price) AS price FROM offers GROUP BY k),
best AS (SELECT o.k, o.price, min(o.vendor_id) AS vendor_id FROM offers o JOIN m ON m.k = o.k AND m.price = o.price
         GROUP BY o.k, o.price),
vr AS (SELECT x.vendor_id AS vendor_id, max(x.vendor_name) AS vendor_name
       FROM (SELECT unnest(vendors) AS x FROM component) WHERE x.vendor_id IS NOT NULL GROUP BY x.vendor_id)
SELECT lab.label AS part_type, best.price, best.vendor_id, vr.vendor_name
FROM best JOIN lab ON lab.k = best.k LEFT JOIN vr ON vr.vendor_id = best.vendor_id
