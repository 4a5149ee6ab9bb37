SELECT first_date AS date, CAST(count(*) AS BIGINT) AS new_users
FROM (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id)
GROUP BY first_date ORDER BY 1
