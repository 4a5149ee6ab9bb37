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
mu AS (SELECT DISTINCT user_id FROM campaign_members WHERE user_id IS NOT NULL AND ads_campaign IS NOT NULL),
mo AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'create_order' AND user_id IN (SELECT user_id FROM mu))
SELECT date, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(revenue) FILTER (WHERE order_id IN (SELECT order_id FROM mo)) AS DECIMAL(38,2)) AS member_revenue
FROM order_value GROUP BY date ORDER BY 1
