WITH members AS (
    SELECT DISTINCT ads_campaign, user_id FROM campaign_members
    WHERE ads_campaign IS NOT NULL AND user_id IS NOT NULL
),
first_seen AS (
    SELECT user_id, CAST(min(time) AS DATE) AS start_date FROM user_actions GROUP BY user_id
)
SELECT DISTINCT m.ads_campaign, m.user_id, ua.time
FROM members m JOIN user_actions ua USING (user_id)
