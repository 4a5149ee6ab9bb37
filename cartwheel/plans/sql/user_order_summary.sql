WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
valid AS (
    SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids
    FROM shop_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cancelled)
),
units AS (
    SELECT order_id, CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id
    FROM valid
),
items AS (
    SELECT u.order_id, u.date, u.product_id, p.name, p.price
    FROM units u JOIN products p ON p.product_id = u.product_id
),
order_value AS (
    SELECT order_id, date, sum(price) AS revenue, count(*) AS units FROM items GROUP BY order_id, date
),
creators AS (
    SELECT DISTINCT ON (order_id) order_id, user_id FROM user_actions
    WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)
),
purchases AS (
    SELECT c.user_id, v.order_id, v.creation_time, CAST(v.creation_time AS DATE) AS date,
           coalesce(ov.revenue, 0) AS value
    FROM valid v JOIN creators c USING (order_id) LEFT JOIN order_value ov USING (order_id)
),
firsts AS (
    SELECT user_id, arg_min(order_id, (creation_time, order_id)) AS first_order_id,
           CAST(min(creation_time) AS DATE) AS first_date
    FROM purchases GROUP BY user_id
),
pf AS (SELECT p.*, f.first_order_id, f.first_date FROM purchases p JOIN firsts f USING (user_id)),
span AS (SELECT user_id, CAST(min(time) AS DATE) AS a, CAST(max(time) AS DATE) AS b FROM user_actions GROUP BY user_id),
cr AS (
    SELECT user_id, count(*) AS created, count(*) FILTER (WHERE order_id IN (SELECT order_id FROM cancelled)) AS canc
    FROM (SELECT DISTINCT user_id, order_id FROM user_actions WHERE action = 'create_order') GROUP BY user_id
),
pu AS (SELECT user_id, sum(value) AS revenue, min(date) AS fod FROM purchases GROUP BY user_id)
SELECT span.user_id, span.a AS first_active_date, span.b AS last_active_date,
       CAST(coalesce(cr.created, 0) AS BIGINT) AS created_orders, CAST(coalesce(cr.canc, 0) AS BIGINT) AS cancelled_orders,
       CAST(coalesce(cr.created, 0) - coalesce(cr.canc, 0) AS BIGINT) AS valid_orders,
       CAST(coalesce(pu.revenue, 0) AS DECIMAL(38,2)) AS revenue, pu.fod AS first_order_date
FROM span LEFT JOIN cr USING (user_id) LEFT JOIN pu USING (user_id)
