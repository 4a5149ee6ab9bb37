WITH nu AS (
    SELECT d AS date, count(*) AS n FROM (SELECT user_id, CAST(min(time) AS DATE) AS d FROM user_actions GROUP BY user_id) GROUP BY d
),
nc AS (
    SELECT d AS date, count(*) AS n FROM (SELECT courier_id, CAST(min(time) AS DATE) AS d FROM courier_actions GROUP BY courier_id) GROUP BY d
),
j AS (SELECT coalesce(nu.date, nc.date) AS date, coalesce(nu.n, 0) AS nu, coalesce(nc.n, 0) AS nc FROM nu FULL JOIN nc USING (date)),
t AS (SELECT *, sum(nu) OVER w AS tu, sum(nc) OVER w AS tc FROM j WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
l AS (SELECT *, lag(tu) OVER (ORDER BY date) AS ptu, lag(tc) OVER (ORDER BY date) AS ptc FROM t)
SELECT date, CAST(nu AS BIGINT) AS new_users, CAST(nc AS BIGINT) AS new_couriers, CAST(tu AS BIGINT) AS total_users,
       CAST(tc AS BIGINT) AS total_couriers, CASE WHEN (ptu) <> 0 THEN CAST(CAST(sign(CAST((tu - ptu) * 100 AS HUGEINT)) * sign(CAST((ptu) * 100 AS HUGEINT)) * ((20000 * abs(CAST((tu - ptu) * 100 AS HUGEINT)) + abs(CAST((ptu) * 100 AS HUGEINT))) // (2 * abs(CAST((ptu) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS users_growth, CASE WHEN (ptc) <> 0 THEN CAST(CAST(sign(CAST((tc - ptc) * 100 AS HUGEINT)) * sign(CAST((ptc) * 100 AS HUGEINT)) * ((20000 * abs(CAST((tc - ptc) * 100 AS HUGEINT)) + abs(CAST((ptc) * 100 AS HUGEINT))) // (2 * abs(CAST((ptc) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS couriers_growth
FROM l ORDER BY 1
