WITH members AS (
    SELECT DISTINCT ads_campaign, user_id FROM campaign_members
    WHERE ads_campaign IS NOT NULL AND user_id IS NOT NULL
),
first_seen AS (
    SELECT user_id, CAST(min(time) AS DATE) AS start_date FROM user_actions GROUP BY user_id
),
mf AS (SELECT m.ads_campaign, m.user_id, f.start_date FROM members m JOIN first_seen f USING (user_id))
SELECT ads_campaign, user_id, start_date,
       (SELECT CAST(count(*) AS BIGINT) FROM mf m2 WHERE m2.ads_campaign = mf.ads_campaign AND m2.start_date = mf.start_date) AS cohort_size
FROM mf
