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
rev AS (SELECT date, sum(price) AS revenue FROM items GROUP BY date),
aud AS (
    SELECT CAST(time AS DATE) AS date,
           count(DISTINCT user_id) AS all_users,
           count(DISTINCT user_id) FILTER (WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)) AS paying_users,
           count(DISTINCT order_id) FILTER (WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)) AS all_orders
    FROM user_actions GROUP BY 1
)
SELECT date, CASE WHEN (all_users) <> 0 THEN CAST(CAST(sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((all_users) * 100 AS HUGEINT)) * ((200 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((all_users) * 100 AS HUGEINT))) // (2 * abs(CAST((all_users) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS arpu, CASE WHEN (paying_users) <> 0 THEN CAST(CAST(sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((paying_users) * 100 AS HUGEINT)) * ((200 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((paying_users) * 100 AS HUGEINT))) // (2 * abs(CAST((paying_users) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS arppu,
       CASE WHEN (all_orders) <> 0 THEN CAST(CAST(sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((all_orders) * 100 AS HUGEINT)) * ((200 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((all_orders) * 100 AS HUGEINT))) // (2 * abs(CAST((all_orders) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS aov
FROM rev JOIN aud USING (date) ORDER BY date
