SELECT order_id, CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id
FROM (SELECT DISTINCT order_id, creation_time, product_ids FROM shop_orders WHERE order_id IS NOT NULL)
