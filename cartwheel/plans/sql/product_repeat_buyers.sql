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
bn AS (SELECT DISTINCT i.order_id, i.name, p.user_id FROM items i JOIN purchases p USING (order_id)),
pu AS (SELECT name, user_id, count(*) AS n FROM bn GROUP BY 1, 2)
SELECT name AS product_name, CAST(count(*) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
       CASE WHEN (count(*)) <> 0 THEN CAST(CAST(sign(CAST((count(*) FILTER (WHERE n >= 2)) * 100 AS HUGEINT)) * sign(CAST((count(*)) * 100 AS HUGEINT)) * ((20000 * abs(CAST((count(*) FILTER (WHERE n >= 2)) * 100 AS HUGEINT)) + abs(CAST((count(*)) * 100 AS HUGEINT))) // (2 * abs(CAST((count(*)) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS repeat_rate
FROM pu GROUP BY 1 ORDER BY 1
