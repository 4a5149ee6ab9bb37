SELECT CAST(creation_time AS DATE) AS date, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT DISTINCT order_id, creation_time, product_ids FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 1 ORDER BY 1
