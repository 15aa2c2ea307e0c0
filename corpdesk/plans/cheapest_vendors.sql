-- Every vendor-part pair for the cheapest 'Cup' parts priced below 4.
WITH typed AS (SELECT * FROM component WHERE strip_accents(lower(part_type)) = 'cup'),
m AS (SELECT min(price) AS m FROM typed WHERE price < 4),
pairs AS (SELECT DISTINCT vendor_id, part_id FROM (
            SELECT part_id, x.vendor_id AS vendor_id FROM (SELECT part_id, unnest(vendors) AS x FROM typed
                                                         WHERE price = (SELECT m FROM m)))
          WHERE vendor_id IS NOT NULL),
vr AS (SELECT x.vendor_id AS vendor_id, max(x.vendor_name) AS vendor_name
       FROM (SELECT unnest(vendors) AS x FROM component) WHERE x.vendor_id IS NOT NULL GROUP BY x.vendor_id)
SELECT pairs.vendor_id, vr.vendor_name AS name FROM pairs JOIN vr ON vr.vendor_id = pairs.vendor_id
