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
o AS (SELECT CAST(creation_time AS DATE) AS date, count(DISTINCT order_id) AS orders FROM valid GROUP BY 1),
p AS (SELECT date, count(DISTINCT order_id) AS priced FROM items GROUP BY 1)
SELECT o.date, CAST(o.orders AS BIGINT) AS orders, CAST(coalesce(p.priced, 0) AS BIGINT) AS priced_orders
FROM o LEFT JOIN p USING (date) ORDER BY 1
