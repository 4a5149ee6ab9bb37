WITH members AS (
    SELECT DISTINCT ads_campaign, user_id FROM campaign_members
    WHERE ads_campaign IS NOT NULL AND user_id IS NOT NULL
),
first_seen AS (
    SELECT user_id, CAST(min(time) AS DATE) AS start_date FROM user_actions GROUP BY user_id
),
cancelled AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
valid_creates AS (
    SELECT user_id, order_id FROM user_actions
    WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)
),
payers AS (
    SELECT m.ads_campaign, m.user_id, f.start_date
    FROM members m JOIN first_seen f USING (user_id)
    WHERE m.user_id IN (SELECT user_id FROM valid_creates)
)
SELECT ads_campaign, min(start_date) AS cohort_start, CAST(count(*) AS BIGINT) AS payers,
       CASE WHEN (count(*)) <> 0 THEN CAST(CAST(sign(CAST((250000) * 100 AS HUGEINT)) * sign(CAST((count(*)) * 100 AS HUGEINT)) * ((200 * abs(CAST((250000) * 100 AS HUGEINT)) + abs(CAST((count(*)) * 100 AS HUGEINT))) // (2 * abs(CAST((count(*)) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS cac
FROM payers GROUP BY ads_campaign ORDER BY ads_campaign
