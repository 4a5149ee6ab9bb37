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
bk AS (SELECT DISTINCT order_id, name FROM items),
n AS (SELECT count(DISTINCT order_id) AS n FROM bk),
single AS (SELECT name, count(*) AS c FROM bk GROUP BY name),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS orders
    FROM bk a JOIN bk b ON a.order_id = b.order_id AND a.name < b.name
    GROUP BY 1, 2 HAVING count(*) >= 100
)
SELECT p.name_a, p.name_b, CAST(p.orders AS BIGINT) AS orders, p.orders / (SELECT n FROM n) AS support,
       p.orders / sa.c AS confidence_ab, p.orders / sb.c AS confidence_ba
FROM pairs p JOIN single sa ON sa.name = p.name_a JOIN single sb ON sb.name = p.name_b
