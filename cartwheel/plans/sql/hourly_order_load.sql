WITH cancel_first AS (
    SELECT order_id, min(time) AS first_cancel FROM user_actions WHERE action = 'cancel_order' GROUP BY order_id
),
orders AS (SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids FROM shop_orders WHERE order_id IS NOT NULL)
SELECT CAST(creation_time AS DATE) AS date, CAST(hour(creation_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM cancel_first)) AS BIGINT) AS valid_orders,
       CAST(coalesce(sum(coalesce(len(product_ids), 0)) FILTER (WHERE order_id NOT IN (SELECT order_id FROM cancel_first)), 0) AS BIGINT) AS units
FROM orders GROUP BY 1, 2 ORDER BY 1, 2
