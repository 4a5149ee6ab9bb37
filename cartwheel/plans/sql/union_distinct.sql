SELECT order_id FROM user_actions UNION SELECT order_id FROM courier_actions
