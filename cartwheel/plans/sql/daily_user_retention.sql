WITH d AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS date FROM user_actions),
f AS (SELECT user_id, min(date) AS start_date FROM d GROUP BY user_id),
sizes AS (SELECT start_date, count(*) AS size FROM f GROUP BY 1),
ret AS (
    SELECT f.start_date, CAST(d.date - f.start_date AS BIGINT) AS day_number, count(*) AS retained
    FROM d JOIN f USING (user_id) GROUP BY 1, 2
)
SELECT ret.start_date, ret.day_number, CAST(sizes.size AS BIGINT) AS cohort_size, CAST(ret.retained AS BIGINT) AS retained_users,
       CASE WHEN (sizes.size) <> 0 THEN CAST(CAST(sign(CAST((ret.retained) * 100 AS HUGEINT)) * sign(CAST((sizes.size) * 100 AS HUGEINT)) * ((200 * abs(CAST((ret.retained) * 100 AS HUGEINT)) + abs(CAST((sizes.size) * 100 AS HUGEINT))) // (2 * abs(CAST((sizes.size) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS retention
FROM ret JOIN sizes USING (start_date) ORDER BY 1, 2
