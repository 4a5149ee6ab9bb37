WITH cancel_first AS (
    SELECT order_id, min(time) AS first_cancel FROM user_actions WHERE action = 'cancel_order' GROUP BY order_id
),
orders AS (SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids FROM shop_orders WHERE order_id IS NOT NULL),
d AS (
    SELECT CAST(o.creation_time AS DATE) AS date, count(*) AS created_orders, count(c.order_id) AS cancelled_orders,
           count(*) FILTER (WHERE CAST(c.first_cancel AS DATE) > CAST(o.creation_time AS DATE)) AS late
    FROM orders o LEFT JOIN cancel_first c USING (order_id) GROUP BY 1
)
SELECT date, CAST(created_orders AS BIGINT) AS created_orders, CAST(cancelled_orders AS BIGINT) AS cancelled_orders,
       CASE WHEN (created_orders) <> 0 THEN CAST(CAST(sign(CAST((cancelled_orders) * 100 AS HUGEINT)) * sign(CAST((created_orders) * 100 AS HUGEINT)) * ((20000 * abs(CAST((cancelled_orders) * 100 AS HUGEINT)) + abs(CAST((created_orders) * 100 AS HUGEINT))) // (2 * abs(CAST((created_orders) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS cancel_rate, CAST(late AS BIGINT) AS late_cancellations
FROM d ORDER BY date
