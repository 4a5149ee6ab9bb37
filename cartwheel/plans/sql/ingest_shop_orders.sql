WITH good AS (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL AND creation_time IS NOT NULL)
SELECT order_id, creation_time, product_ids, CAST(coalesce(len(product_ids), 0) AS BIGINT) AS units,
       CAST(coalesce((SELECT count(*) FROM (SELECT unnest(g.product_ids) AS p) WHERE p IS NULL OR p NOT IN (SELECT product_id FROM products)), 0) AS BIGINT) AS unknown_units
FROM good g
