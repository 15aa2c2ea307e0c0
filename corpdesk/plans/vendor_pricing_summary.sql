-- Per vendor: parts supplied, distinct part types, and lowest, mean (cents, half up) and highest price.
WITH s AS (SELECT DISTINCT vendor_id, part_id, k, price FROM (
             SELECT part_id, strip_accents(lower(part_type)) AS k, price, x.vendor_id AS vendor_id
             FROM (SELECT part_id, part_type, price, unnest(vendors) AS x FROM component))
           WHERE vendor_id IS NOT NULL),
v AS (SELECT vendor_id, count(*) AS parts, count(DISTINCT k) AS part_types, min(price) AS min_price,
             sum(CAST(price * 100 AS HUGEINT)) AS cents, count(price) AS n, max(price) AS max_price
      FROM s GROUP BY vendor_id),
vr AS (SELECT x.vendor_id AS vendor_id, max(x.vendor_name) AS vendor_name
       FROM (SELECT unnest(vendors) AS x FROM component) WHERE x.vendor_id IS NOT NULL GROUP BY x.vendor_id)
SELECT v.vendor_id, vr.vendor_name, v.parts, v.part_types, v.min_price,
       CAST(CASE WHEN n = 0 THEN NULL WHEN cents >= 0 THEN (2 * cents + n) // (2 * n)
                 ELSE -((-2 * cents + n) // (2 * n)) END / 100.0 AS DECIMAL(10, 2)) AS mean_price,
       v.max_price
FROM v JOIN vr ON vr.vendor_id = v.vendor_id
