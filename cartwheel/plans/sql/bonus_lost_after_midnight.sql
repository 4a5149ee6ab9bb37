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
po AS (
    SELECT courier_id, order_id, min(time) FILTER (WHERE action = 'accept_order') AS acc,
           min(time) FILTER (WHERE action = 'deliver_order') AS del
    FROM courier_actions WHERE order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY 1, 2
),
sp AS (
    SELECT courier_id, CAST(acc AS DATE) AS date, count(*) AS spillover FROM po
    WHERE CAST(del AS DATE) > CAST(acc AS DATE) GROUP BY 1, 2
)
SELECT sp.courier_id, sp.date, CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries, CAST(sp.spillover AS BIGINT) AS spillover,
       CAST(CASE WHEN sp.date < DATE '2022-09-01' THEN 400 ELSE 500 END AS DECIMAL(38,2)) AS lost_bonus
FROM sp LEFT JOIN deliveries d USING (courier_id, date)
WHERE coalesce(d.deliveries, 0) < 5 AND coalesce(d.deliveries, 0) + sp.spillover >= 5 ORDER BY 1, 2
