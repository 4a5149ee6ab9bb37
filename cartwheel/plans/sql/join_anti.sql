SELECT DISTINCT ON (order_id) order_id, creation_time FROM shop_orders
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM courier_actions WHERE action = 'deliver_order')
