-- Distinct (vendor, part) supply pairs.
SELECT DISTINCT vendor_id, part_id FROM (
  SELECT part_id, x.vendor_id AS vendor_id FROM (SELECT part_id, unnest(vendors) AS x FROM component))
WHERE vendor_id IS NOT NULL
