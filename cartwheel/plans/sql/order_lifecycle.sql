WITH o AS (
    SELECT order_id, min(creation_time) AS ct, max(coalesce(len(product_ids), 0)) AS units
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
u AS (
    SELECT order_id, arg_min(user_id, (time, user_id)) FILTER (WHERE action = 'create_order') AS user_id,
           min(time) FILTER (WHERE action = 'create_order') AS created,
           min(time) FILTER (WHERE action = 'cancel_order') AS cancelled_at
    FROM user_actions GROUP BY order_id
),
c AS (
    SELECT order_id, arg_min(courier_id, (time, courier_id)) FILTER (WHERE action = 'accept_order') AS courier_id,
           min(time) FILTER (WHERE action = 'accept_order') AS accepted_at,
           min(time) FILTER (WHERE action = 'deliver_order') AS delivered_at
    FROM courier_actions GROUP BY order_id
),
k AS (SELECT order_id FROM o UNION SELECT order_id FROM u WHERE created IS NOT NULL)
SELECT k.order_id, u.user_id, coalesce(o.ct, u.created) AS created_at, u.cancelled_at, c.courier_id, c.accepted_at,
       c.delivered_at, CAST(coalesce(o.units, 0) AS BIGINT) AS units,
       CASE WHEN u.cancelled_at IS NOT NULL THEN 'cancelled' WHEN c.delivered_at IS NOT NULL THEN 'delivered'
            WHEN c.accepted_at IS NOT NULL THEN 'accepted' ELSE 'created' END AS status
FROM k LEFT JOIN o USING (order_id) LEFT JOIN u USING (order_id) LEFT JOIN c USING (order_id)
