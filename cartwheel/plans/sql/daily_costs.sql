WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
deliveries AS (
    SELECT courier_id, CAST(time AS DATE) AS date, count(DISTINCT order_id) AS deliveries
    FROM courier_actions
    WHERE action = 'deliver_order' AND order_id NOT IN (SELECT order_id FROM cancelled)
    GROUP BY courier_id, CAST(time AS DATE)
),
earnings AS (
    SELECT courier_id, date, deliveries,
           CAST(150 * deliveries AS DECIMAL(38,2)) AS piece_pay,
           CAST(CASE WHEN deliveries >= 5 THEN CASE WHEN date < DATE '2022-09-01' THEN 400 ELSE 500 END ELSE 0 END AS DECIMAL(38,2)) AS bonus
    FROM deliveries
),
pay AS (
    SELECT date, count(*) AS couriers, count(*) FILTER (WHERE bonus > 0) AS bonus_couriers,
           CAST(sum(deliveries) AS BIGINT) AS deliveries, CAST(sum(piece_pay + bonus) AS DECIMAL(38,2)) AS courier_pay
    FROM earnings GROUP BY date
),
cancelled2 AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
valid AS (
    SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids
    FROM shop_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cancelled2)
),
counts AS (SELECT CAST(creation_time AS DATE) AS date, count(DISTINCT order_id) AS orders FROM valid GROUP BY 1),
c AS (
    SELECT counts.date, counts.orders, pay.deliveries,
           CASE WHEN counts.date < DATE '2022-09-01' THEN 120000 ELSE 150000 END AS fixed_cost,
           counts.orders * CASE WHEN counts.date < DATE '2022-09-01' THEN 140 ELSE 115 END AS assembly_cost,
           pay.courier_pay
    FROM counts JOIN pay USING (date)
)
SELECT date, CAST(orders AS BIGINT) AS orders, deliveries,
       CAST(fixed_cost AS DECIMAL(38,2)) AS fixed_cost, CAST(assembly_cost AS DECIMAL(38,2)) AS assembly_cost,
       courier_pay, CAST(fixed_cost + assembly_cost + courier_pay AS DECIMAL(38,2)) AS costs
FROM c ORDER BY date
