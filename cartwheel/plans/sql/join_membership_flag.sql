SELECT user_id, order_id, time,
       order_id IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order') AS cancelled
FROM user_actions WHERE action = 'create_order'
