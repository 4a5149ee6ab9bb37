WITH nu AS (
    SELECT date, count(*) AS new_users FROM (
        SELECT user_id, CAST(min(time) AS DATE) AS date FROM user_actions GROUP BY user_id) GROUP BY date
),
nc AS (
    SELECT date, count(*) AS new_couriers FROM (
        SELECT courier_id, CAST(min(time) AS DATE) AS date FROM courier_actions GROUP BY courier_id) GROUP BY date
),
t AS (
    SELECT date, new_users, new_couriers,
           sum(new_users) OVER w AS total_users, sum(new_couriers) OVER w AS total_couriers
    FROM nu LEFT JOIN nc USING (date)
    WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
l AS (
    SELECT *, lag(new_users) OVER w AS p_nu, lag(new_couriers) OVER w AS p_nc,
           lag(total_users) OVER w AS p_tu, lag(total_couriers) OVER w AS p_tc
    FROM t WINDOW w AS (ORDER BY date)
)
SELECT date, CAST(new_users AS BIGINT) AS new_users, CAST(new_couriers AS BIGINT) AS new_couriers,
       CAST(total_users AS BIGINT) AS total_users, CAST(total_couriers AS BIGINT) AS total_couriers,
       CASE WHEN (p_nu) <> 0 THEN CAST(CAST(sign(CAST((new_users - p_nu) * 100 AS HUGEINT)) * sign(CAST((p_nu) * 100 AS HUGEINT)) * ((20000 * abs(CAST((new_users - p_nu) * 100 AS HUGEINT)) + abs(CAST((p_nu) * 100 AS HUGEINT))) // (2 * abs(CAST((p_nu) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS new_users_change,
       CASE WHEN (p_nc) <> 0 THEN CAST(CAST(sign(CAST((new_couriers - p_nc) * 100 AS HUGEINT)) * sign(CAST((p_nc) * 100 AS HUGEINT)) * ((20000 * abs(CAST((new_couriers - p_nc) * 100 AS HUGEINT)) + abs(CAST((p_nc) * 100 AS HUGEINT))) // (2 * abs(CAST((p_nc) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS new_couriers_change,
       CASE WHEN (p_tu) <> 0 THEN CAST(CAST(sign(CAST((total_users - p_tu) * 100 AS HUGEINT)) * sign(CAST((p_tu) * 100 AS HUGEINT)) * ((20000 * abs(CAST((total_users - p_tu) * 100 AS HUGEINT)) + abs(CAST((p_tu) * 100 AS HUGEINT))) // (2 * abs(CAST((p_tu) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS total_users_growth,
       CASE WHEN (p_tc) <> 0 THEN CAST(CAST(sign(CAST((total_couriers - p_tc) * 100 AS HUGEINT)) * sign(CAST((p_tc) * 100 AS HUGEINT)) * ((20000 * abs(CAST((total_couriers - p_tc) * 100 AS HUGEINT)) + abs(CAST((p_tc) * 100 AS HUGEINT))) // (2 * abs(CAST((p_tc) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS total_couriers_growth
FROM l ORDER BY date
