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
d AS (SELECT date, sum(price) AS revenue, count(*) AS units, count(DISTINCT order_id) AS orders FROM items GROUP BY date)
SELECT date, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders,
       CAST(sum(revenue) OVER w AS DECIMAL(38,2)) AS total_revenue, CAST(sum(units) OVER w AS BIGINT) AS total_units,
       CAST(sum(orders) OVER w AS BIGINT) AS total_orders
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ORDER BY date
