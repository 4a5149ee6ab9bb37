SELECT CAST(time AS DATE) AS date,
       CAST(count(DISTINCT user_id) FILTER (WHERE action = 'cancel_order') AS BIGINT) AS cancelling_users,
       CAST(count(DISTINCT order_id) FILTER (WHERE action = 'cancel_order') AS BIGINT) AS cancelled_orders
FROM user_actions GROUP BY 1 ORDER BY 1
