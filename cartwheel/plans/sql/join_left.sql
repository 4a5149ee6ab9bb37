WITH nu AS (
    SELECT d AS date, count(*) AS new_users FROM (SELECT user_id, CAST(min(time) AS DATE) AS d FROM user_actions GROUP BY user_id) GROUP BY d
),
nc AS (
    SELECT d AS date, count(*) AS new_couriers FROM (SELECT courier_id, CAST(min(time) AS DATE) AS d FROM courier_actions GROUP BY courier_id) GROUP BY d
)
SELECT date, CAST(new_users AS BIGINT) AS new_users, CAST(new_couriers AS BIGINT) AS new_couriers
FROM nu LEFT JOIN nc USING (date) ORDER BY 1
