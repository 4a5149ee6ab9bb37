WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
valid AS (
    SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids
    FROM shop_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cancelled)
),
s AS (SELECT CAST(coalesce(len(product_ids), 0) AS BIGINT) AS basket_size, count(*) AS orders FROM valid GROUP BY 1)
SELECT basket_size, CAST(orders AS BIGINT) AS orders, CASE WHEN ((SELECT sum(orders) FROM s)) <> 0 THEN CAST(CAST(sign(CAST((orders) * 100 AS HUGEINT)) * sign(CAST(((SELECT sum(orders) FROM s)) * 100 AS HUGEINT)) * ((20000 * abs(CAST((orders) * 100 AS HUGEINT)) + abs(CAST(((SELECT sum(orders) FROM s)) * 100 AS HUGEINT))) // (2 * abs(CAST(((SELECT sum(orders) FROM s)) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS share
FROM s ORDER BY 1
