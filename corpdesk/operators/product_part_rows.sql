-- One row per product and part with the summed quantity.
SELECT product_id, part_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM (
  SELECT product_id, x.part_id AS part_id, x.quantity AS quantity FROM (SELECT product_id, unnest(parts) AS x FROM product))
WHERE part_id IS NOT NULL GROUP BY product_id, part_id
