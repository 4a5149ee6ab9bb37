WITH w AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week FROM user_actions
),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS size FROM f GROUP BY 1),
ret AS (
    SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS BIGINT) AS week_number, count(*) AS retained
    FROM w JOIN f USING (user_id) GROUP BY 1, 2
)
SELECT ret.cohort_week, ret.week_number, CAST(sizes.size AS BIGINT) AS cohort_size, CAST(ret.retained AS BIGINT) AS retained_users,
       CASE WHEN (sizes.size) <> 0 THEN CAST(CAST(sign(CAST((ret.retained) * 100 AS HUGEINT)) * sign(CAST((sizes.size) * 100 AS HUGEINT)) * ((20000 * abs(CAST((ret.retained) * 100 AS HUGEINT)) + abs(CAST((sizes.size) * 100 AS HUGEINT))) // (2 * abs(CAST((sizes.size) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 10000 AS DECIMAL(38,4)) END AS retention
FROM ret JOIN sizes USING (cohort_week) ORDER BY 1, 2
