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
sizes AS (SELECT first_date, count(*) AS buyers FROM firsts GROUP BY 1),
daily AS (
    SELECT first_date, CAST(date - first_date AS BIGINT) AS day_number, sum(value) AS revenue FROM pf GROUP BY 1, 2
),
cum AS (
    SELECT *, sum(revenue) OVER (PARTITION BY first_date ORDER BY day_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cr
    FROM daily
)
SELECT cum.first_date, cum.day_number, CAST(sizes.buyers AS BIGINT) AS buyers, CAST(cum.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(cum.cr AS DECIMAL(38,2)) AS cumulative_revenue, CASE WHEN (sizes.buyers) <> 0 THEN CAST(CAST(sign(CAST((cum.cr) * 100 AS HUGEINT)) * sign(CAST((sizes.buyers) * 100 AS HUGEINT)) * ((200 * abs(CAST((cum.cr) * 100 AS HUGEINT)) + abs(CAST((sizes.buyers) * 100 AS HUGEINT))) // (2 * abs(CAST((sizes.buyers) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS ltv
FROM cum JOIN sizes USING (first_date) ORDER BY 1, 2
