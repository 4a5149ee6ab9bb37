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
d AS (SELECT date, sum(price) AS revenue, count(*) AS units, count(DISTINCT order_id) AS orders FROM items GROUP BY date),
l AS (SELECT *, lag(revenue) OVER w AS pr, lag(units) OVER w AS pu, lag(orders) OVER w AS po FROM d WINDOW w AS (ORDER BY date))
SELECT date, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders,
       CASE WHEN (pr) <> 0 THEN CAST(CAST(sign(CAST((revenue - pr) * 100 AS HUGEINT)) * sign(CAST((pr) * 100 AS HUGEINT)) * ((20000 * abs(CAST((revenue - pr) * 100 AS HUGEINT)) + abs(CAST((pr) * 100 AS HUGEINT))) // (2 * abs(CAST((pr) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS revenue_change, CASE WHEN (pu) <> 0 THEN CAST(CAST(sign(CAST((units - pu) * 100 AS HUGEINT)) * sign(CAST((pu) * 100 AS HUGEINT)) * ((20000 * abs(CAST((units - pu) * 100 AS HUGEINT)) + abs(CAST((pu) * 100 AS HUGEINT))) // (2 * abs(CAST((pu) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS units_change,
       CASE WHEN (po) <> 0 THEN CAST(CAST(sign(CAST((orders - po) * 100 AS HUGEINT)) * sign(CAST((po) * 100 AS HUGEINT)) * ((20000 * abs(CAST((orders - po) * 100 AS HUGEINT)) + abs(CAST((po) * 100 AS HUGEINT))) // (2 * abs(CAST((po) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS orders_change
FROM l ORDER BY date
