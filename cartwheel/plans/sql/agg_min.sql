SELECT user_id, min(time) AS first_time, max(time) AS last_time FROM user_actions GROUP BY user_id
