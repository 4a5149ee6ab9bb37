WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
)
SELECT CAST(time AS DATE) AS date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS all_users,
       CAST(count(DISTINCT user_id) FILTER (WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)) AS BIGINT) AS paying_users,
       CAST(count(DISTINCT order_id) FILTER (WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)) AS BIGINT) AS all_orders
FROM user_actions GROUP BY 1 ORDER BY 1
