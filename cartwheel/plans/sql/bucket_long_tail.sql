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
rev AS (SELECT name AS product_name, sum(price) AS revenue FROM items GROUP BY name),
tot AS (SELECT sum(revenue) AS total FROM rev),
shares AS (
    SELECT product_name, revenue, CASE WHEN (total) <> 0 THEN CAST(CAST(sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((total) * 100 AS HUGEINT)) * ((20000 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((total) * 100 AS HUGEINT))) // (2 * abs(CAST((total) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS share
    FROM rev CROSS JOIN tot
)
SELECT CASE WHEN share < 1.5 THEN 'OTHER' ELSE product_name END AS product_name,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(share) AS DECIMAL(38,2)) AS share_in_revenue
FROM shares GROUP BY 1 ORDER BY revenue DESC
