WITH cancel_first AS (
    SELECT order_id, min(time) AS first_cancel FROM user_actions WHERE action = 'cancel_order' GROUP BY order_id
),
orders AS (SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids FROM shop_orders WHERE order_id IS NOT NULL),
u AS (SELECT order_id, unnest(product_ids) AS product_id FROM orders)
SELECT product_id, CAST(count(*) AS BIGINT) AS units, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM cancel_first)) AS BIGINT) AS valid_units
FROM u WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY 1 ORDER BY 1
