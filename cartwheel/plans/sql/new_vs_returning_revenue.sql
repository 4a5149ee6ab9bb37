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
fs AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id),
new_orders AS (
    SELECT DISTINCT ua.order_id FROM user_actions ua
    JOIN fs ON fs.user_id = ua.user_id AND CAST(ua.time AS DATE) = fs.first_date
    WHERE ua.action = 'create_order'
),
d AS (
    SELECT date, sum(revenue) AS revenue,
           sum(revenue) FILTER (WHERE order_id IN (SELECT order_id FROM new_orders)) AS new_rev
    FROM order_value GROUP BY date
)
SELECT date, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(new_rev AS DECIMAL(38,2)) AS new_users_revenue,
       CASE WHEN new_rev IS NOT NULL THEN CASE WHEN (revenue) <> 0 THEN CAST(CAST(sign(CAST((new_rev) * 100 AS HUGEINT)) * sign(CAST((revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((new_rev) * 100 AS HUGEINT)) + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END END AS new_users_revenue_share,
       CASE WHEN new_rev IS NOT NULL THEN CASE WHEN (revenue) <> 0 THEN CAST(CAST(sign(CAST((revenue - new_rev) * 100 AS HUGEINT)) * sign(CAST((revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((revenue - new_rev) * 100 AS HUGEINT)) + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END END AS old_users_revenue_share
FROM d ORDER BY date
