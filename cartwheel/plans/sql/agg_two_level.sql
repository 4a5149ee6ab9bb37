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
)
SELECT date, CAST(count(*) AS BIGINT) AS couriers, CAST(max(deliveries) AS BIGINT) AS max_deliveries,
       CASE WHEN (count(*)) <> 0 THEN CAST(CAST(sign(CAST((sum(deliveries)) * 100 AS HUGEINT)) * sign(CAST((count(*)) * 100 AS HUGEINT)) * ((200 * abs(CAST((sum(deliveries)) * 100 AS HUGEINT)) + abs(CAST((count(*)) * 100 AS HUGEINT))) // (2 * abs(CAST((count(*)) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS avg_deliveries
FROM deliveries GROUP BY date ORDER BY 1
