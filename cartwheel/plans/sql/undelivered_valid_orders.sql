WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
valid AS (
    SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids
    FROM shop_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cancelled)
),
acc AS (
    SELECT order_id, arg_min(courier_id, (time, courier_id)) AS courier_id FROM courier_actions
    WHERE action = 'accept_order' GROUP BY order_id
)
SELECT v.order_id, v.creation_time, acc.order_id IS NOT NULL AS accepted, acc.courier_id
FROM valid v LEFT JOIN acc USING (order_id)
WHERE v.order_id NOT IN (SELECT order_id FROM courier_actions WHERE action = 'deliver_order')
ORDER BY 1
