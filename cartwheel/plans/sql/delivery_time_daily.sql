WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
valid AS (
    SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids
    FROM shop_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cancelled)
),
fd AS (SELECT order_id, min(time) AS delivered_at FROM courier_actions WHERE action = 'deliver_order' GROUP BY order_id),
lead AS (
    SELECT CAST(fd.delivered_at AS DATE) AS date,
           CAST(epoch_us(fd.delivered_at) - epoch_us(v.creation_time) AS DOUBLE) / 60000000.0 AS minutes,
           CAST(fd.delivered_at AS DATE) > CAST(v.creation_time AS DATE) AS nxt
    FROM valid v JOIN fd USING (order_id)
),
ranked AS (
    SELECT date, minutes, row_number() OVER (PARTITION BY date ORDER BY minutes) AS rn, count(*) OVER (PARTITION BY date) AS n
    FROM lead
)
SELECT l.date, CAST(count(*) AS BIGINT) AS deliveries, avg(minutes) AS avg_minutes,
       (SELECT r.minutes FROM ranked r WHERE r.date = l.date AND r.rn = CAST(ceil(r.n / 2.0) AS BIGINT)) AS median_minutes,
       max(minutes) AS max_minutes, CAST(count(*) FILTER (WHERE nxt) AS BIGINT) AS next_day
FROM lead l GROUP BY l.date ORDER BY 1
