WITH u AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS users FROM user_actions GROUP BY 1),
c AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT courier_id) AS couriers FROM courier_actions GROUP BY 1)
SELECT coalesce(u.date, c.date) AS date, CAST(coalesce(users, 0) AS BIGINT) AS users, CAST(coalesce(couriers, 0) AS BIGINT) AS couriers
FROM u FULL JOIN c ON u.date = c.date ORDER BY 1
