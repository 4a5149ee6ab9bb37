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
daily AS (SELECT date, sum(price) AS revenue FROM items GROUP BY date),
t AS (
    SELECT date, revenue,
           sum(revenue) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_revenue,
           lag(revenue) OVER (ORDER BY date) AS prev
    FROM daily
)
SELECT date, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue,
       CASE WHEN (prev) <> 0 THEN CAST(CAST(sign(CAST((revenue - prev) * 100 AS HUGEINT)) * sign(CAST((prev) * 100 AS HUGEINT)) * ((20000 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS revenue_change
FROM t ORDER BY date
