WITH members AS (
    SELECT DISTINCT ads_campaign, user_id FROM campaign_members
    WHERE ads_campaign IS NOT NULL AND user_id IS NOT NULL
),
first_seen AS (
    SELECT user_id, CAST(min(time) AS DATE) AS start_date FROM user_actions GROUP BY user_id
)
SELECT m.ads_campaign, f.start_date, CAST(count(*) AS BIGINT) AS users
FROM members m JOIN first_seen f USING (user_id)
GROUP BY m.ads_campaign, f.start_date ORDER BY 1, 2
