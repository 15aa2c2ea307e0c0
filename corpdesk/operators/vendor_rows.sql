-- One row per vendor named on any component, with its non-null name.
SELECT x.vendor_id AS vendor_id, max(x.vendor_name) AS vendor_name
FROM (SELECT unnest(vendors) AS x FROM component) WHERE x.vendor_id IS NOT NULL GROUP BY x.vendor_id
