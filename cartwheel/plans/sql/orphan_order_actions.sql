SELECT DISTINCT ON (order_id, action) order_id, action, user_id, time
FROM user_actions WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
ORDER BY order_id, action
