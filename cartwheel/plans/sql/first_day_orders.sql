WITH fs AS (
    SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id
)
SELECT DISTINCT ON (ua.order_id) ua.order_id, ua.user_id, fs.first_date
FROM user_actions ua JOIN fs ON fs.user_id = ua.user_id AND CAST(ua.time AS DATE) = fs.first_date
WHERE ua.action = 'create_order'
