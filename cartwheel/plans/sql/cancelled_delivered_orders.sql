WITH orders AS (SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids FROM shop_orders WHERE order_id IS NOT NULL),
units AS (
    SELECT order_id, CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id
    FROM orders
),
items AS (
    SELECT u.order_id, u.date, u.product_id, p.name, p.price
    FROM units u JOIN products p ON p.product_id = u.product_id
),
u AS (
    SELECT order_id, arg_min(user_id, time) FILTER (WHERE action = 'create_order') AS user_id,
           min(time) FILTER (WHERE action = 'cancel_order') AS cancelled_at
    FROM user_actions GROUP BY order_id
),
c AS (
    SELECT order_id, arg_min(courier_id, (time, courier_id)) AS courier_id, min(time) AS delivered_at
    FROM courier_actions WHERE action = 'deliver_order' GROUP BY order_id
),
val AS (SELECT order_id, sum(price) AS v FROM items GROUP BY order_id)
SELECT u.order_id, u.user_id, c.courier_id, u.cancelled_at, c.delivered_at,
       u.cancelled_at < c.delivered_at AS cancelled_first, CAST(coalesce(val.v, 0) AS DECIMAL(38,2)) AS order_value
FROM u JOIN c USING (order_id) LEFT JOIN val USING (order_id)
WHERE u.cancelled_at IS NOT NULL ORDER BY 1
