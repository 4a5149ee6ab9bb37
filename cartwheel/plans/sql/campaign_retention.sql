WITH members AS (
    SELECT DISTINCT ads_campaign, user_id FROM campaign_members
    WHERE ads_campaign IS NOT NULL AND user_id IS NOT NULL
),
first_seen AS (
    SELECT user_id, CAST(min(time) AS DATE) AS start_date FROM user_actions GROUP BY user_id
),
act AS (
    SELECT DISTINCT m.ads_campaign, m.user_id, f.start_date,
           CAST(CAST(ua.time AS DATE) - f.start_date AS BIGINT) AS day_number
    FROM members m JOIN user_actions ua USING (user_id) JOIN first_seen f USING (user_id)
),
sizes AS (
    SELECT m.ads_campaign, f.start_date, count(*) AS size
    FROM members m JOIN first_seen f USING (user_id) GROUP BY 1, 2
),
ret AS (
    SELECT ads_campaign, start_date, day_number, count(*) AS retained
    FROM act WHERE day_number IN (0, 1, 7) GROUP BY 1, 2, 3
)
SELECT ret.ads_campaign, ret.start_date, ret.day_number, CASE WHEN (sizes.size) <> 0 THEN CAST(CAST(sign(CAST((ret.retained) * 100 AS HUGEINT)) * sign(CAST((sizes.size) * 100 AS HUGEINT)) * ((200 * abs(CAST((ret.retained) * 100 AS HUGEINT)) + abs(CAST((sizes.size) * 100 AS HUGEINT))) // (2 * abs(CAST((sizes.size) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS retention
FROM ret JOIN sizes USING (ads_campaign, start_date)
ORDER BY 1, 2, 3
