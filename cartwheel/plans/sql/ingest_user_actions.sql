SELECT DISTINCT user_id, order_id, action, time FROM user_actions
WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND time IS NOT NULL AND action IN ('create_order', 'cancel_order')
