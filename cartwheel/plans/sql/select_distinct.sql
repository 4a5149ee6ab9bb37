SELECT DISTINCT user_id, CAST(time AS DATE) AS date FROM user_actions
