SELECT order_id, creation_time, product_ids FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order')
